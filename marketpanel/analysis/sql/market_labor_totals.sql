SELECT market_id, observation_date, count(*) AS county_count, sum(workers) AS labor_force,
       sum(unemployed) AS unemployment_count, sum(unemployed) / sum(workers) * 100 AS unemployment_rate,
       count(*) FILTER (abs(rate - unemployed / workers * 100) > 0.1) AS inconsistent_counties
FROM (
    SELECT market_id, left(series_id, -2) AS county, observation_date,
           max(value) FILTER (unit = 'labor_force') AS workers,
           max(value) FILTER (unit = 'unemployment_count') AS unemployed,
           max(value) FILTER (unit = 'unemployment_rate') AS rate
    FROM raw_labor
    GROUP BY ALL
)
WHERE workers > 0 AND unemployed IS NOT NULL
GROUP BY market_id, observation_date
