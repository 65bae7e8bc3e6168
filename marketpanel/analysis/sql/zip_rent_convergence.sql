-- uses: zip_rents
WITH levels AS (
    SELECT market_id, region_id, CAST(year(month) AS INTEGER) AS year, ln(median(rent)) AS level
    FROM zip_rents
    GROUP BY ALL
)
SELECT market_id, early.year AS first_year, late.year AS last_year, count(*) AS zip_count,
       avg(late.level - early.level) * 100 AS mean_growth,
       CASE WHEN early.year < late.year AND count(DISTINCT early.level) > 1
            THEN regr_slope(late.level - early.level, early.level) END AS slope,
       stddev_pop(early.level) * 100 AS first_spread, stddev_pop(late.level) * 100 AS last_spread
FROM levels AS early JOIN levels AS late USING (market_id, region_id)
WHERE early.year <= late.year
GROUP BY market_id, early.year, late.year
QUALIFY row_number() OVER (
    PARTITION BY market_id
    ORDER BY (zip_count - 1) * (last_year - first_year) DESC, last_year - first_year DESC,
             last_year DESC
) = 1
