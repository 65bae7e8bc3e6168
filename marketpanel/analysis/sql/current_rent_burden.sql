-- uses: monthly_metrics
SELECT r.market_id, r.observation_date, r.zip_median_asking_rent_usd AS rent,
       i.county_median_household_income AS income,
       CAST(year(i.observation_date) AS INTEGER) AS income_year,
       CAST(year(r.observation_date) - income_year AS INTEGER) AS years_stale,
       rent * 12 / income * 100 AS rent_burden_pct,
       rent * 12 / income > 0.30 AS is_above_30_pct_threshold
FROM monthly_metrics AS r
ASOF JOIN (SELECT * FROM monthly_metrics WHERE county_median_household_income > 0) AS i
    ON r.market_id = i.market_id AND r.observation_date >= i.observation_date
WHERE r.zip_median_asking_rent_usd IS NOT NULL
