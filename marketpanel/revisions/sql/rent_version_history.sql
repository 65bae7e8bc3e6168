WITH updates AS (
    SELECT DISTINCT market_id, region_id, observation_date, value, loaded_at, update_id
    FROM rent_updates
    WHERE region_id IS NOT NULL AND observation_date IS NOT NULL
), versions AS (
    SELECT *, 1 AS turn FROM updates
    UNION ALL
    SELECT market_id, region_id, observation_date, value, loaded_at, NULL, 0
    FROM raw_rent SEMI JOIN updates USING (market_id, region_id, observation_date)
), changes AS (
    SELECT *
    FROM versions
    WINDOW history AS (
        PARTITION BY market_id, region_id, observation_date ORDER BY turn, loaded_at, update_id
    )
    QUALIFY row_number() OVER history = 1 OR value IS DISTINCT FROM lag(value) OVER history
)
SELECT market_id, region_id, observation_date, CAST(row_number() OVER history AS INTEGER) AS version,
       value, loaded_at AS valid_from, lead(loaded_at) OVER history AS valid_to
FROM changes
WINDOW history AS (
    PARTITION BY market_id, region_id, observation_date ORDER BY turn, loaded_at, update_id
)
