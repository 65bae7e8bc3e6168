-- uses: rent_and_cpi_levels
SELECT market_id, observation_date, series,
       if(abs(tenths % 1) = 0.5, round(tenths / 2) * 2, round(tenths)) / 10 + 0.0 AS value
FROM (
    SELECT *, x / nullif(first(x) OVER history, 0) * 100 * 10 AS tenths
    FROM rent_and_cpi_levels
    WINDOW history AS (PARTITION BY market_id, series ORDER BY observation_date)
)
WHERE tenths IS NOT NULL
