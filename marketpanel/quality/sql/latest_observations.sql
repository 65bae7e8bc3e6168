-- uses: stacked_series
SELECT table_name, market_id, code, metric_name,
       max(observation_date) AS latest_date,
       last(value ORDER BY observation_date) AS latest_value,
       max(observation_date) FILTER (value IS NOT NULL) AS valid_date,
       last(value ORDER BY observation_date) FILTER (value IS NOT NULL) AS valid_value
FROM stacked_series
GROUP BY ALL
