-- uses: supply_demand
SELECT market_id, driver, count(x) AS pair_count,
       if(count(x) >= 12 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL)
           AS correlation
FROM (
    SELECT market_id, driver, if(rent_growth_3m_pct IS NULL, NULL, lagged) AS x,
           if(lagged IS NULL, NULL, rent_growth_3m_pct) AS y
    FROM supply_demand
    UNPIVOT INCLUDE NULLS (
        lagged FOR driver IN (rent_growth_lag_3m, employment_growth_lag_3m, permit_growth_lag_3m)
    )
)
GROUP BY market_id, driver
