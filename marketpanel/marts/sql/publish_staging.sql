SELECT 'stg_cpi' AS view_name, CAST(NULL AS BIGINT) AS market_id, series_id AS code,
       CAST(NULL AS VARCHAR) AS zip_code, 'cpi_index' AS metric_name, observation_date,
       value AS metric_value, CAST(NULL AS BOOLEAN) AS is_forward_filled, loaded_at
FROM raw_cpi
UNION ALL
SELECT 'stg_permits', market_id, series_id, NULL, 'permit_count', observation_date, value, NULL,
       loaded_at
FROM raw_permits
UNION ALL
SELECT 'stg_rent', market_id, region_id, region_name, 'asking_rent_usd', observation_date, value,
       NULL, loaded_at
FROM raw_rent
UNION ALL
SELECT 'stg_labor', market_id, series_id, NULL, unit, observation_date, value, NULL, loaded_at
FROM raw_labor
UNION ALL
SELECT 'stg_survey', market_id, geography, NULL, variable_name,
       make_date(year(observation_date), month, 1), value, month > 1, loaded_at
FROM (SELECT *, unnest(range(1, 13)) AS month FROM raw_survey)
UNION ALL
SELECT 'stg_sales', market_id, region_id, NULL, metric_name, observation_date, value, NULL, loaded_at
FROM raw_sales
