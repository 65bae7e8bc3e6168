WITH files AS (
    SELECT file_id, landed_at, [
        [
            if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^,"])*),', 1)
        ]
        FOR line IN regexp_extract_all(body, '(?:"[^"]*"|[^\r\n"])+')
    ] AS lines
    FROM rent_files
), lines AS (
    SELECT *, nullif(cells[list_position(names, 'RegionID')], '') AS region_id,
           nullif(cells[list_position(names, 'RegionName')], '') AS region_name
    FROM (
        SELECT file_id, landed_at, lines[1] AS names, unnest(range(1, len(lines))) AS place,
               unnest(lines[2:]) AS cells
        FROM files
    )
    WHERE list_has_all(names, ['RegionID', 'RegionName'])
), cells AS (
    SELECT *, count(*) OVER (PARTITION BY file_id, place, day) AS namesakes
    FROM (
        SELECT * EXCLUDE (names, cells), len(cells) <= len(names) AS fits, unnest(names) AS day,
               coalesce(unnest(cells), '') AS text
        FROM lines
    )
    WHERE day NOT IN (
        'RegionID', 'SizeRank', 'RegionName', 'RegionType', 'StateName', 'State', 'City', 'Metro',
        'CountyName'
    )
)
SELECT file_id, CAST(place AS INTEGER) AS position, region_id, region_name,
       if(day SIMILAR TO '\d{4}-\d\d-\d\d', TRY_CAST(day AS DATE), NULL) AS observation_date,
       if(text SIMILAR TO '[-+.0-9eE]+', TRY_CAST(text AS DOUBLE), NULL) AS value,
       'rent' AS source, 'USD' AS unit, true AS is_seasonally_adjusted, landed_at AS loaded_at
FROM cells
QUALIFY observation_date >= DATE '2015-01-01' AND value NOTNULL AND bool_and(
    fits AND namesakes = 1 AND region_id NOTNULL AND observation_date NOTNULL
    AND (text IN ('', 'NA', 'NaN') OR isfinite(value)) IS TRUE
) OVER (PARTITION BY file_id)
