-- uses: monthly_metrics
SELECT market_id, observation_date, price, rent, rate_pct, price * factor AS payment,
       price * factor / rent AS payment_to_rent, price * factor < rent AS buying_is_cheaper,
       rent / factor AS breakeven_price,
       CASE WHEN income > 0 THEN price * factor * 12 / income * 100 END AS payment_burden_pct
FROM (
    SELECT market_id, months.observation_date, metro_median_sale_price AS price,
           zip_median_asking_rent_usd AS rent, county_median_household_income AS income, rate_pct,
           0.8 * (rate_pct / 1200) / (1 - pow(1 + rate_pct / 1200, -360)) AS factor
    FROM monthly_metrics AS months
    ASOF LEFT JOIN (SELECT * FROM mortgage_rates WHERE term_years = 30 AND rate_pct > 0) AS rates
        ON months.observation_date >= rates.observation_date
)
WHERE price > 0 AND rent > 0
