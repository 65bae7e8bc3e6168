-- uses: monthly_metrics, index_scores
SELECT market_id, count(zip_median_asking_rent_usd) AS rent_months,
       count(county_median_household_income) AS income_months,
       count(rent_burden_pct) AS burden_months,
       CASE WHEN rent_months = 0 THEN 'no_rent'
            WHEN income_months = 0 THEN 'no_income'
            WHEN burden_months = 0 THEN 'no_burden'
            WHEN count(burden) = 0 THEN 'constant_burden'
            WHEN count(cpi) = 0 THEN 'constant_cpi'
            WHEN count(income) = 0 THEN 'constant_income'
            WHEN count(supply) = 0 THEN 'constant_supply'
            ELSE 'ready'
       END AS status
FROM monthly_metrics LEFT JOIN index_scores USING (market_id, observation_date)
GROUP BY market_id
