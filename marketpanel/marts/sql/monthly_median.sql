SELECT market_id, month AS observation_date,
       (rents[(len(rents) + 1) // 2] + rents[len(rents) // 2 + 1]) / 2 AS zip_median_asking_rent_usd,
       zip_count
FROM (
    SELECT market_id, CAST(date_trunc('month', observation_date) AS DATE) AS month,
           list_sort(list(value) FILTER (value IS NOT NULL)) AS rents,
           count(DISTINCT region_name) AS zip_count
    FROM raw_rent
    GROUP BY ALL
)
