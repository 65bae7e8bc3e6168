SELECT market_id, observation_date,
       max(value) FILTER (unit = 'unemployment_rate') AS county_unemployment_rate,
       max(value) FILTER (unit = 'unemployment_count') AS county_unemployment_count,
       max(value) FILTER (unit = 'labor_force') AS county_labor_force_count
FROM raw_labor
GROUP BY ALL
