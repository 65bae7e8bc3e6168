-- uses: supply_demand
SELECT market_id, observation_date, series, value
FROM supply_demand
UNPIVOT (value FOR series IN (
    metro_permit_count, county_labor_force_count, rent_growth_3m_pct, labor_force_growth_3m_pct,
    permit_growth_3m_pct
))
