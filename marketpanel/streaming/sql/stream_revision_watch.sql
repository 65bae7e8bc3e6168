SELECT market_id, region_id, observation_date, count(DISTINCT value) AS versions,
       min(value) AS min_value, max(value) AS max_value, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM rent_updates
WHERE region_id IS NOT NULL AND observation_date IS NOT NULL AND value > 0
GROUP BY ALL
HAVING max(value) > min(value) * 1.05
