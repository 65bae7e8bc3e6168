WITH versions AS (
    SELECT *, unnest([DATE '2025-02-15', DATE '2025-03-15', DATE '2025-04-15', DATE '2025-05-15'])
                  AS known_on
    FROM (SELECT * FROM raw_rent UNION ALL BY NAME SELECT * FROM rent_updates)
    WHERE region_id IS NOT NULL AND observation_date IS NOT NULL
), known AS (
    SELECT known_on, market_id, CAST(date_trunc('month', observation_date) AS DATE) AS month, value
    FROM versions
    WHERE update_id IS NULL OR epoch(loaded_at) < epoch(known_on)
    QUALIFY row_number() OVER (
        PARTITION BY known_on, market_id, region_id, observation_date
        ORDER BY update_id IS NULL, loaded_at DESC, update_id DESC
    ) = 1
)
SELECT known_on, market_id, month AS observation_date, median(value) AS median_rent,
       count(*) AS value_count
FROM known
WHERE value IS NOT NULL
GROUP BY ALL
