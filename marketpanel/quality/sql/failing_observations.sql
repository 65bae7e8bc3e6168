WITH stored AS (
    SELECT 'raw_cpi' AS table_name, series_id AS code, * FROM raw_cpi
    UNION ALL BY NAME
    SELECT 'raw_permits' AS table_name, series_id AS code, * FROM raw_permits
    UNION ALL BY NAME
    SELECT 'raw_rent' AS table_name, region_id AS code, * FROM raw_rent
    UNION ALL BY NAME
    SELECT 'raw_labor' AS table_name, series_id AS code, unit AS metric_name, *,
           ['unemployment_rate', 'unemployment_count', 'labor_force'] AS known
    FROM raw_labor
    UNION ALL BY NAME
    SELECT 'raw_survey' AS table_name, geography AS code, variable_name AS metric_name, *,
           ['median_household_income', 'median_gross_rent', 'gross_rent_pct_of_income'] AS known
    FROM raw_survey
    UNION ALL BY NAME
    SELECT 'raw_sales' AS table_name, region_id AS code, *,
           ['median_sale_price', 'median_list_price', 'homes_sold', 'inventory', 'median_dom',
            'avg_sale_to_list'] AS known
    FROM raw_sales
), problems AS (
    SELECT *, 'null_value' AS problem FROM stored WHERE value IS NULL AND table_name <> 'raw_labor'
    UNION ALL
    SELECT *, 'null_zip' FROM stored WHERE table_name = 'raw_rent' AND region_name IS NULL
    UNION ALL
    SELECT *, 'unknown_metric' FROM stored
    WHERE known IS NOT NULL AND list_contains(known, metric_name) IS NOT TRUE
    UNION ALL
    SELECT *, 'unknown_variable' FROM stored
    WHERE variable_code NOT IN ('B19013_001E', 'B25064_001E', 'B25070_001E')
    UNION ALL
    SELECT *, 'off_calendar' FROM stored
    WHERE day(observation_date) <> 1 AND table_name NOT IN ('raw_rent', 'raw_survey')
)
SELECT table_name, market_id, code, metric_name, observation_date, value, problem FROM problems
