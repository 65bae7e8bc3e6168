-- uses: zip_rents
SELECT market_id, region_id, CAST(year AS INTEGER) AS year, income,
       CAST(count(*) AS INTEGER) AS months, avg(rent * 12 / income * 100) AS mean_burden_pct,
       CAST(count(*) FILTER (rent * 12 / income > 0.30) AS INTEGER) AS months_above_30
FROM (SELECT *, year(month) AS year FROM zip_rents)
JOIN (
    SELECT market_id, year(observation_date) AS year, max(value) AS income
    FROM raw_survey
    WHERE variable_name = 'median_household_income'
    GROUP BY ALL
) USING (market_id, year)
WHERE income > 0
GROUP BY ALL
