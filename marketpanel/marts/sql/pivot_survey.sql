SELECT market_id, make_date(year, month, 1) AS observation_date,
       max(value) FILTER (name = 'median_household_income') AS county_median_household_income,
       max(value) FILTER (name = 'median_gross_rent') AS county_median_gross_rent,
       max(value) FILTER (name = 'gross_rent_pct_of_income') AS county_gross_rent_pct_of_income,
       month > 1 AS county_acs_is_forward_filled
FROM (
    SELECT market_id, variable_name AS name, value, year(observation_date) AS year,
           unnest(range(1, 13)) AS month
    FROM raw_survey
)
GROUP BY market_id, year, month
