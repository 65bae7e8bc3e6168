-- uses: stacked_series
SELECT table_name, market_id, metric_name, observation_date, count(*) AS row_count,
       min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT * FROM stacked_series WHERE table_name <> 'raw_rent'
    UNION ALL
    SELECT 'raw_survey', market_id, geography, variable_code, observation_date, value FROM raw_survey
)
GROUP BY ALL
HAVING count(*) > 1
