-- The base mart's non-null rents and CPI values as two long series.
-- uses: monthly_metrics
SELECT market_id, observation_date, series, x
FROM monthly_metrics
UNPIVOT (x FOR series IN (zip_median_asking_rent_usd AS rent, national_cpi_index AS cpi))
