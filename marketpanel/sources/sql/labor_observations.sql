-- The observations of the labor responses, with the place of their series in the body.
WITH responses AS (
    SELECT payload_id, landed_at, json_extract(document, '$.Results.series[*]') AS entries
    FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM api_payloads)
    WHERE feed = 'labor' AND http_status = 200 AND (document ->> '$.status') = 'REQUEST_SUCCEEDED'
), series AS (
    SELECT payload_id, landed_at, unnest(range(len(entries))) AS series_position,
           unnest(entries) ->> '$.seriesID' AS series_id,
           json_extract(unnest(entries), '$.data[*]') AS elements
    FROM responses
), texts AS (
    SELECT * EXCLUDE (elements), unnest(range(len(elements))) AS place,
           unnest(elements) ->> '$.year' AS year, unnest(elements) ->> '$.period' AS period,
           unnest(elements) ->> '$.value' AS text
    FROM series
)
SELECT series_position, payload_id, CAST(place AS INTEGER) AS position, series_id,
       TRY_CAST(year || '-' || period[2:] || '-01' AS DATE) AS observation_date,
       if(text SIMILAR TO '[-+.0-9eE]+', TRY_CAST(text AS DOUBLE), NULL) AS value, 'labor' AS source,
       CASE right(series_id, 2) WHEN '03' THEN 'unemployment_rate'
                                WHEN '04' THEN 'unemployment_count'
                                WHEN '06' THEN 'labor_force'
                                ELSE 'unknown'
       END AS unit,
       false AS is_seasonally_adjusted, landed_at AS loaded_at
FROM texts
WHERE starts_with(period, 'M') AND period <> 'M13'
QUALIFY observation_date >= DATE '2015-01-01' AND bool_and(
    series_id NOTNULL AND observation_date NOTNULL AND (text IN ('-', '') OR isfinite(value)) IS TRUE
) OVER (PARTITION BY payload_id)
