WITH responses AS (
    SELECT payload_id, landed_at, TRY_CAST(request_key AS INTEGER) AS survey_year,
           from_json(if(json_valid(body), body, NULL), '[["VARCHAR"]]') AS matrix
    FROM api_payloads
    WHERE feed = 'survey' AND http_status = 200 AND request_key SIMILAR TO '\d{4}'
), counties AS (
    SELECT *, cells[list_position(names, 'NAME')] AS geography
    FROM (
        SELECT * EXCLUDE (matrix), matrix[1] AS names, unnest(range(1, len(matrix))) AS place,
               unnest(matrix[2:]) AS cells
        FROM responses
    )
    QUALIFY bool_and(geography NOTNULL AND len(cells) >= len(names)) OVER (PARTITION BY payload_id)
), texts AS (
    SELECT *, cells[list_position(names, variable_code)] AS text
    FROM (
        SELECT *, unnest(['B19013_001E', 'B25064_001E', 'B25070_001E']) AS variable_code,
               unnest(['median_household_income', 'median_gross_rent', 'gross_rent_pct_of_income'])
                   AS variable_name
        FROM counties
    )
    WHERE list_contains(names, variable_code) AND survey_year BETWEEN 2015 AND 2023
)
SELECT payload_id, CAST(place AS INTEGER) AS position, survey_year, variable_code, variable_name,
       geography, make_date(survey_year, 1, 1) AS observation_date,
       if(text NOT IN ('-1', '-666666666') AND text SIMILAR TO '[-+.0-9eE]+'
              AND isfinite(TRY_CAST(text AS DOUBLE)), TRY_CAST(text AS DOUBLE), NULL) AS value,
       'survey' AS source, 'USD' AS unit, false AS is_seasonally_adjusted, landed_at AS loaded_at
FROM texts
