-- The four components of the index and their unrounded scores, income and supply turned around.
-- uses: monthly_metrics, rent_burden
WITH burdened AS (
    SELECT market_id, observation_date, rent_burden_pct, income_is_forward_filled,
           national_cpi_index AS cpi, m.county_median_household_income AS income,
           nullif(lag(national_cpi_index, 12) OVER market, 0) AS old_cpi,
           nullif(lag(m.county_median_household_income, 12) OVER market, 0) AS old_income,
           metro_permit_count / nullif(county_labor_force_count, 0) AS permits_per_worker
    FROM rent_burden JOIN monthly_metrics AS m USING (market_id, observation_date)
    WHERE rent_burden_pct IS NOT NULL
    WINDOW market AS (PARTITION BY market_id ORDER BY observation_date)
), components AS (
    SELECT market_id, observation_date, rent_burden_pct,
           round((cpi - old_cpi) / old_cpi * 100 * 100) / 100 + 0.0 AS cpi_yoy_growth_pct,
           round((income - old_income) / old_income * 100 * 100) / 100 + 0.0 AS income_growth_yoy_pct,
           round(permits_per_worker * 1000 * 10000) / 10000 + 0.0 AS supply_response_rate,
           income_is_forward_filled
    FROM burdened
), filled AS (
    SELECT *, rent_burden_pct AS b, coalesce(cpi_yoy_growth_pct, 0) AS c,
           coalesce(income_growth_yoy_pct, 0) AS i, coalesce(supply_response_rate, 0) AS s
    FROM components
)
SELECT * EXCLUDE (b, c, i, s),
       (b - min(b) OVER m) / nullif(max(b) OVER m - min(b) OVER m, 0) * 100 AS burden,
       (c - min(c) OVER m) / nullif(max(c) OVER m - min(c) OVER m, 0) * 100 AS cpi,
       100 - (i - min(i) OVER m) / nullif(max(i) OVER m - min(i) OVER m, 0) * 100 AS income,
       100 - (s - min(s) OVER m) / nullif(max(s) OVER m - min(s) OVER m, 0) * 100 AS supply
FROM filled
WINDOW m AS (PARTITION BY market_id)
