SELECT DISTINCT update_id, u.market_id, u.region_id, u.observation_date, u.value,
       r.value AS stored_rent, income, u.value * 12 / income * 100 AS burden_pct
FROM (SELECT * FROM rent_updates WHERE region_id NOTNULL AND observation_date NOTNULL) AS u
ASOF JOIN (SELECT * FROM raw_rent WHERE value IS NOT NULL) AS r
    ON u.market_id = r.market_id AND u.region_id = r.region_id
    AND u.observation_date >= r.observation_date
ASOF JOIN (
    SELECT market_id, observation_date, max(value) AS income
    FROM raw_survey
    WHERE variable_name = 'median_household_income' AND value > 0
    GROUP BY ALL
) AS i ON u.market_id = i.market_id AND u.observation_date >= i.observation_date
WHERE u.value * 12 / income > 0.30 AND NOT r.value * 12 / income > 0.30
