-- uses: stacked_series
WITH trended AS (
    SELECT * EXCLUDE (around),
           if(len(around) = 13, (around[1] + around[13]) / 24 + list_sum(around[2:12]) / 12, NULL)
               AS trend
    FROM (
        SELECT *, month(observation_date) AS season,
               list(value) OVER (
                   PARTITION BY table_name, market_id, code, metric_name ORDER BY observation_date
                   RANGE BETWEEN INTERVAL 6 MONTH PRECEDING AND INTERVAL 6 MONTH FOLLOWING
               ) AS around
        FROM stacked_series
        WHERE table_name IN ('raw_labor', 'raw_sales') AND value > 0 AND day(observation_date) = 1
    )
), factors AS (
    SELECT * EXCLUDE (ratio),
           if(count(ratio) OVER series = 12, ratio / avg(ratio) OVER series, NULL) AS seasonal_factor
    FROM (
        SELECT table_name, market_id, code, metric_name, season, avg(value / trend) AS ratio
        FROM trended
        GROUP BY ALL
    )
    WINDOW series AS (PARTITION BY table_name, market_id, code, metric_name)
)
SELECT * EXCLUDE (season), value / seasonal_factor AS adjusted
FROM trended JOIN factors USING (table_name, market_id, code, metric_name, season)
