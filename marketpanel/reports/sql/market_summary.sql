-- uses: monthly_metrics, rent_burden, supply_demand, affordability_index
SELECT market_id, m.observation_date AS metrics_as_of, m.national_cpi_index,
       m.zip_median_asking_rent_usd, m.county_unemployment_rate, m.county_median_household_income,
       b.observation_date AS rent_burden_as_of, b.rent_burden_pct, b.is_above_30_pct_threshold,
       s.observation_date AS supply_demand_as_of, s.rent_growth_3m_pct, s.labor_force_growth_3m_pct,
       s.permit_growth_3m_pct, a.observation_date AS affordability_as_of, a.affordability_index
FROM markets
LEFT JOIN (
    SELECT DISTINCT ON (market_id) * FROM monthly_metrics ORDER BY observation_date DESC
) AS m USING (market_id)
LEFT JOIN (
    SELECT DISTINCT ON (market_id) * FROM rent_burden ORDER BY observation_date DESC
) AS b USING (market_id)
LEFT JOIN (
    SELECT DISTINCT ON (market_id) * FROM supply_demand ORDER BY observation_date DESC
) AS s USING (market_id)
LEFT JOIN (
    SELECT DISTINCT ON (market_id) * FROM affordability_index ORDER BY observation_date DESC
) AS a USING (market_id)
