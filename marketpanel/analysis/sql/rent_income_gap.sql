-- uses: monthly_metrics
WITH yearly AS (
    SELECT market_id, CAST(year(observation_date) AS INTEGER) AS year,
           CAST(count(zip_median_asking_rent_usd) AS INTEGER) AS months,
           avg(zip_median_asking_rent_usd) AS rent, avg(county_median_household_income) AS income,
           avg(national_cpi_index) AS cpi
    FROM monthly_metrics
    GROUP BY ALL
    HAVING months > 0
), base AS (
    SELECT DISTINCT ON (market_id) * FROM yearly WHERE rent > 0 AND income > 0 AND cpi > 0 ORDER BY year
)
SELECT y.*, b.year AS base_year,
       if(y.income > 0, y.rent / y.income / (b.rent / b.income) * 100, NULL) AS rent_to_income_index,
       if(y.cpi > 0, y.rent / y.cpi / (b.rent / b.cpi) * 100, NULL) AS rent_to_cpi_index
FROM yearly AS y LEFT JOIN base AS b USING (market_id)
