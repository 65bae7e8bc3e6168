-- uses: zip_rents
WITH RECURSIVE smoothed AS (
    SELECT market_id, region_id, count(*) AS observations, max(month) AS last_month,
           min(month) AS month, arg_min(rent, month) AS level, CAST(0 AS DOUBLE) AS trend
    FROM zip_rents
    GROUP BY market_id, region_id
    UNION ALL
    SELECT s.market_id, s.region_id, observations, last_month,
           CAST(s.month + INTERVAL 1 MONTH AS DATE),
           coalesce(0.5 * rent + 0.5 * (level + trend), level + trend),
           coalesce(0.1 * (0.5 * rent + 0.5 * (level + trend) - level) + 0.9 * trend, trend)
    FROM smoothed AS s
    LEFT JOIN zip_rents AS r
        ON r.market_id = s.market_id AND r.region_id = s.region_id
        AND r.month = s.month + INTERVAL 1 MONTH
    WHERE s.month < last_month
)
SELECT market_id, region_id, observations, last_month, level, level + 12 * trend AS forecast_12m
FROM smoothed
WHERE month = last_month
