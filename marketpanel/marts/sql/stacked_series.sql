-- The four monthly market feeds as plain series.
SELECT 'raw_permits' AS table_name, market_id, series_id AS code, 'permit_count' AS metric_name,
       observation_date, value
FROM raw_permits
UNION ALL
SELECT 'raw_rent', market_id, region_id, 'asking_rent_usd', observation_date, value FROM raw_rent
UNION ALL
SELECT 'raw_labor', market_id, series_id, unit, observation_date, value FROM raw_labor
UNION ALL
SELECT 'raw_sales', market_id, region_id, metric_name, observation_date, value FROM raw_sales
