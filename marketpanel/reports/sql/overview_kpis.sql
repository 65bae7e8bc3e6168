-- uses: monthly_metrics, rent_burden, affordability_index
WITH rents AS (
    SELECT market_id, observation_date AS rent_month, zip_median_asking_rent_usd AS rent
    FROM monthly_metrics
    WHERE zip_median_asking_rent_usd IS NOT NULL
), newest_rent AS (
    SELECT now.*, (now.rent - old.rent) / nullif(old.rent, 0) * 100 * 10 AS tenths
    FROM (SELECT DISTINCT ON (market_id) * FROM rents ORDER BY rent_month DESC) AS now
    LEFT JOIN rents AS old
        ON old.market_id = now.market_id AND old.rent_month = now.rent_month - INTERVAL 1 YEAR
)
SELECT market_id, rent_month, rent,
       if(abs(tenths % 1) = 0.5, round(tenths / 2) * 2, round(tenths)) / 10 + 0.0 AS rent_yoy_pct,
       b.rent_burden_pct, b.is_above_30_pct_threshold, a.affordability_index, permits_trailing_12
FROM markets
LEFT JOIN newest_rent USING (market_id)
LEFT JOIN (
    SELECT DISTINCT ON (market_id) * FROM rent_burden
    WHERE rent_burden_pct IS NOT NULL ORDER BY observation_date DESC
) AS b USING (market_id)
LEFT JOIN (
    SELECT DISTINCT ON (market_id) * FROM affordability_index AS scored
    WHERE scored.affordability_index IS NOT NULL ORDER BY observation_date DESC
) AS a USING (market_id)
LEFT JOIN (
    SELECT market_id,
           list_sum(list(metro_permit_count ORDER BY observation_date DESC)[:12]) AS permits_trailing_12
    FROM monthly_metrics
    WHERE metro_permit_count IS NOT NULL
    GROUP BY market_id
) USING (market_id)
