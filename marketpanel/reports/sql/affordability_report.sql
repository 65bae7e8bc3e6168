-- uses: rent_burden, affordability_index
SELECT market_id, observation_date, 'rent_burden_pct' AS series, rent_burden_pct AS value
FROM rent_burden
WHERE rent_burden_pct IS NOT NULL
UNION ALL
SELECT market_id, observation_date, 'affordability_index', a.affordability_index
FROM affordability_index AS a
WHERE a.affordability_index IS NOT NULL
UNION ALL
SELECT market_id, observation_date, unnest(['income_growth_yoy_pct', 'cpi_yoy_growth_pct']),
       unnest([income_growth_yoy_pct, cpi_yoy_growth_pct])
FROM affordability_index
WHERE income_growth_yoy_pct IS NOT NULL AND cpi_yoy_growth_pct IS NOT NULL
