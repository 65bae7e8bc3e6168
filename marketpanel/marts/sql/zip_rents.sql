-- Each ZIP series' largest positive value per month.
SELECT market_id, region_id, CAST(date_trunc('month', observation_date) AS DATE) AS month,
       max(value) AS rent
FROM raw_rent
WHERE value > 0
GROUP BY ALL
