WITH responses AS (
    SELECT *, json_extract(if(json_valid(body), body, NULL), '$.observations[*]') AS elements
    FROM api_payloads
    WHERE feed IN ('cpi', 'permits') AND http_status = 200 AND request_key IS NOT NULL
), texts AS (
    SELECT payload_id, feed, request_key, landed_at, unnest(range(len(elements))) AS place,
           unnest(elements) ->> '$.date' AS day, unnest(elements) ->> '$.value' AS text
    FROM responses
)
SELECT payload_id, CAST(place AS INTEGER) AS position, request_key AS series_id,
       if(day SIMILAR TO '\d{4}-\d\d-\d\d', TRY_CAST(day AS DATE), NULL) AS observation_date,
       if(text SIMILAR TO '[-+.0-9eE]+', TRY_CAST(text AS DOUBLE), NULL) AS value,
       feed AS source, 'index' AS unit, true AS is_seasonally_adjusted, landed_at AS loaded_at
FROM texts
WHERE text IS DISTINCT FROM '.'
QUALIFY observation_date >= DATE '2015-01-01'
    AND bool_and(observation_date NOTNULL AND isfinite(value) IS TRUE) OVER (PARTITION BY payload_id)
