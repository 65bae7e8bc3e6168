-- uses: monthly_metrics
WITH reported AS (
    SELECT market_id, observation_date, metro_permit_count, county_unemployment_rate,
           county_labor_force_count, zip_median_asking_rent_usd,
           nullif(lag(zip_median_asking_rent_usd, 3) OVER market, 0) AS rent,
           nullif(lag(county_labor_force_count, 3) OVER market, 0) AS labor,
           nullif(lag(metro_permit_count, 3) OVER market, 0) AS permits
    FROM monthly_metrics
    WHERE coalesce(metro_permit_count, county_labor_force_count, zip_median_asking_rent_usd) NOTNULL
    WINDOW market AS (PARTITION BY market_id ORDER BY observation_date)
), grown AS (
    SELECT * EXCLUDE (rent, labor, permits),
           round((zip_median_asking_rent_usd - rent) / rent * 100 * 100) / 100 + 0.0
               AS rent_growth_3m_pct,
           round((county_labor_force_count - labor) / labor * 100 * 100) / 100 + 0.0
               AS labor_force_growth_3m_pct,
           round((metro_permit_count - permits) / permits * 100 * 100) / 100 + 0.0
               AS permit_growth_3m_pct
    FROM reported
)
SELECT *,
       lag(rent_growth_3m_pct, 3) OVER market AS rent_growth_lag_3m,
       lag(labor_force_growth_3m_pct, 3) OVER market AS employment_growth_lag_3m,
       lag(permit_growth_3m_pct, 3) OVER market AS permit_growth_lag_3m
FROM grown
WINDOW market AS (PARTITION BY market_id ORDER BY observation_date)
