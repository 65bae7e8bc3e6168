-- uses: index_scores
WITH scored AS (
    SELECT *, burden * 0.50 + cpi * 0.25 + income * 0.15 + supply * 0.10 AS score FROM index_scores
)
SELECT now.market_id, now.observation_date, now.score - old.score AS index_change,
       (now.burden - old.burden) * 0.50 AS burden_points, (now.cpi - old.cpi) * 0.25 AS cpi_points,
       (now.income - old.income) * 0.15 AS income_points,
       (now.supply - old.supply) * 0.10 AS supply_points
FROM scored AS now JOIN scored AS old USING (market_id)
WHERE old.observation_date = now.observation_date - INTERVAL 1 YEAR AND now.score IS NOT NULL
