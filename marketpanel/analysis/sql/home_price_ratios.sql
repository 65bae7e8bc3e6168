-- uses: monthly_metrics
SELECT market_id, observation_date, metro_median_sale_price AS price,
       if(zip_median_asking_rent_usd > 0, price / (zip_median_asking_rent_usd * 12), NULL)
           AS price_to_rent,
       if(county_median_household_income > 0, price / county_median_household_income, NULL)
           AS price_to_income,
       if(metro_homes_sold > 0, metro_inventory / metro_homes_sold, NULL) AS months_of_supply,
       max(price) OVER (PARTITION BY market_id ORDER BY observation_date) AS peak_price,
       (price - peak_price) / peak_price * 100 AS drawdown_pct
FROM monthly_metrics
WHERE metro_median_sale_price > 0
