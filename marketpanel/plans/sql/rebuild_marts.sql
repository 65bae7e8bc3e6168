-- uses: monthly_metrics, rent_burden, supply_demand, affordability_index
SELECT mart, market_id, count(*) AS row_count, min(observation_date) AS first_month,
       max(observation_date) AS last_month, count(headline) AS headline_count,
       min(headline) AS headline_min, max(headline) AS headline_max
FROM (
    SELECT 'monthly_metrics', market_id, observation_date, zip_median_asking_rent_usd
    FROM monthly_metrics
    UNION ALL
    SELECT 'rent_burden', market_id, observation_date, rent_burden_pct FROM rent_burden
    UNION ALL
    SELECT 'supply_demand', market_id, observation_date, rent_growth_3m_pct FROM supply_demand
    UNION ALL
    SELECT 'affordability_index', market_id, observation_date, a.affordability_index
    FROM affordability_index AS a
) AS marts (mart, market_id, observation_date, headline)
GROUP BY ALL
