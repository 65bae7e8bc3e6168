-- uses: rent_burden, same_zip_rent_index
WITH levels AS MATERIALIZED (
    SELECT market_id, observation_date, zip_median_asking_rent_usd AS rent,
           county_median_household_income AS income, rent_index
    FROM rent_burden JOIN same_zip_rent_index USING (market_id, observation_date)
    WHERE rent > 0 AND income > 0
)
SELECT now.market_id, now.observation_date,
       100 * ln((now.rent / now.income) / (old.rent / old.income)) AS burden_change,
       100 * ln(now.rent_index / old.rent_index) AS rent_effect,
       100 * ln((now.rent / now.rent_index) / (old.rent / old.rent_index)) AS mix_effect,
       100 * ln(old.income / now.income) AS income_effect
FROM levels AS now JOIN levels AS old USING (market_id)
WHERE old.observation_date = now.observation_date - INTERVAL 1 YEAR
