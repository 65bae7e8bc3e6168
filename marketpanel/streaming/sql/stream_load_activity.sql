SELECT to_timestamp(floor(epoch(loaded_at) / 3600) * 3600) AS window_start, count(*) AS row_count,
       count(DISTINCT load_id) AS load_count, count(DISTINCT market_id) AS market_count,
       count(*) FILTER (region_id IS NULL OR observation_date IS NULL) AS null_keys,
       count(*) - count(value) AS null_values, max(observation_date) AS newest_observation
FROM (SELECT DISTINCT * FROM rent_updates)
GROUP BY window_start
