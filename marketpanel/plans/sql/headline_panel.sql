-- uses: monthly_metrics, rent_burden, supply_demand, affordability_index
SELECT market_id, observation_date, m.national_cpi_index, m.metro_permit_count,
       m.metro_median_sale_price, m.county_labor_force_count, m.county_median_household_income,
       m.zip_median_asking_rent_usd, b.rent_burden_pct, s.rent_growth_3m_pct, a.affordability_index
FROM monthly_metrics AS m
LEFT JOIN rent_burden AS b USING (market_id, observation_date)
LEFT JOIN supply_demand AS s USING (market_id, observation_date)
LEFT JOIN affordability_index AS a USING (market_id, observation_date)
