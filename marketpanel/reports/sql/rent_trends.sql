-- uses: rent_and_cpi_levels
SELECT market_id, observation_date, series, x AS value FROM rent_and_cpi_levels WHERE series = 'rent'
UNION ALL
SELECT market_id, observation_date, series || '_yoy',
       if(abs(scaled % 1) = 0.5, round(scaled / 2) * 2, round(scaled)) / 100 + 0.0
FROM (
    SELECT *, (x / nullif(lag(x, 12) OVER history, 0) - 1) * 100 * 100 AS scaled
    FROM rent_and_cpi_levels
    WINDOW history AS (PARTITION BY market_id, series ORDER BY observation_date)
)
WHERE scaled IS NOT NULL
