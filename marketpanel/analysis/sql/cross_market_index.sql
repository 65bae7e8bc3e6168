-- uses: affordability_index
SELECT market_id, observation_date,
       100 * (rank() OVER (ORDER BY rent_burden_pct) - 1) / total AS burden_score,
       100 * (rank() OVER (ORDER BY coalesce(cpi_yoy_growth_pct, 0)) - 1) / total AS cpi_score,
       100 * (rank() OVER (ORDER BY coalesce(income_growth_yoy_pct, 0)) - 1) / total AS income_score,
       100 * (rank() OVER (ORDER BY coalesce(supply_response_rate, 0)) - 1) / total AS supply_score,
       burden_score * 0.50 + cpi_score * 0.25 + (100 - income_score) * 0.15
           + (100 - supply_score) * 0.10 AS national_index
FROM (SELECT *, count(*) OVER () AS total FROM affordability_index)
