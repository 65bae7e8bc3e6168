-- uses: monthly_metrics
SELECT market_id, observation_date, zip_median_asking_rent_usd, county_median_household_income,
       month(observation_date) > 1 AS income_is_forward_filled,
       round(share * 100 * 100) / 100 + 0.0 AS rent_burden_pct,
       share > 0.30 AS is_above_30_pct_threshold
FROM (
    SELECT *, zip_median_asking_rent_usd * 12 / nullif(county_median_household_income, 0) AS share
    FROM monthly_metrics
    WHERE zip_median_asking_rent_usd IS NOT NULL AND county_median_household_income IS NOT NULL
)
