WITH loads AS (
    SELECT market_id, 'raw_cpi' AS table_name, (SELECT max(loaded_at) FROM raw_cpi) AS loaded_at
    FROM markets
    UNION ALL SELECT market_id, 'raw_permits', loaded_at FROM raw_permits
    UNION ALL SELECT market_id, 'raw_rent', loaded_at FROM raw_rent
    UNION ALL SELECT market_id, 'raw_labor', loaded_at FROM raw_labor
    UNION ALL SELECT market_id, 'raw_survey', loaded_at FROM raw_survey
    UNION ALL SELECT market_id, 'raw_sales', loaded_at FROM raw_sales
), expected AS (
    SELECT market_id,
           unnest(['raw_cpi', 'raw_permits', 'raw_rent', 'raw_labor', 'raw_survey', 'raw_sales'])
               AS table_name
    FROM markets
), ages AS (
    SELECT market_id, table_name, max(loaded_at) AS max_loaded_at,
           CAST(floor(epoch(TIMESTAMP '2025-02-15') - epoch(max(loaded_at))) AS BIGINT) AS age_seconds
    FROM expected LEFT JOIN loads USING (market_id, table_name)
    GROUP BY market_id, table_name
)
SELECT *,
       CASE WHEN age_seconds IS NULL THEN 'error'
            WHEN age_seconds > 86400 * if(table_name = 'raw_survey', 550, 60) THEN 'error'
            WHEN age_seconds > 86400 * if(table_name = 'raw_survey', 400, 35) THEN 'warn'
            ELSE 'pass'
       END AS status
FROM ages
