-- uses: monthly_metrics
WITH levels AS (
    SELECT market_id, observation_date, unnest(['labor_yoy', 'rent_yoy']) AS series,
           unnest([county_labor_force_count, zip_median_asking_rent_usd]) AS x
    FROM monthly_metrics
), padded AS (
    SELECT * REPLACE (last_value(x IGNORE NULLS) OVER history AS x)
    FROM levels
    WINDOW history AS (PARTITION BY market_id, series ORDER BY observation_date)
), grown AS (
    SELECT *, (x / nullif(lag(x, 12) OVER history, 0) - 1) * 100 * 100 AS scaled
    FROM padded
    WINDOW history AS (PARTITION BY market_id, series ORDER BY observation_date)
)
SELECT market_id, observation_date, series, value
FROM monthly_metrics
UNPIVOT (value FOR series IN (
    county_unemployment_rate AS unemployment_rate, county_labor_force_count AS labor_force
))
UNION ALL
SELECT market_id, observation_date, series,
       if(abs(scaled % 1) = 0.5, round(scaled / 2) * 2, round(scaled)) / 100 + 0.0
FROM grown
WHERE scaled IS NOT NULL
