WITH reported AS (
    SELECT market_id, region_name, CAST(date_trunc('month', observation_date) AS DATE) AS month
    FROM raw_rent
    WHERE value IS NOT NULL AND region_name IS NOT NULL
)
SELECT market_id, month AS observation_date, count(DISTINCT region_name) AS zip_count, known_zips,
       zip_count / known_zips * 100 AS coverage_pct
FROM reported
JOIN (
    SELECT market_id, count(DISTINCT region_name) AS known_zips FROM reported GROUP BY market_id
) USING (market_id)
GROUP BY market_id, month, known_zips
