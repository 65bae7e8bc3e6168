-- uses: affordability_index
WITH earlier AS (
    SELECT market_id, observation_date, a.affordability_index AS current_index,
           rent_burden_pct AS b, coalesce(cpi_yoy_growth_pct, 0) AS c,
           coalesce(income_growth_yoy_pct, 0) AS i, coalesce(supply_response_rate, 0) AS s
    FROM affordability_index AS a
    WHERE observation_date <= DATE '2021-12-01'
), rescored AS (
    SELECT *,
           (b - min(b) OVER m) / nullif(max(b) OVER m - min(b) OVER m, 0) * 100 * 0.50
           + (c - min(c) OVER m) / nullif(max(c) OVER m - min(c) OVER m, 0) * 100 * 0.25
           + (100 - (i - min(i) OVER m) / nullif(max(i) OVER m - min(i) OVER m, 0) * 100) * 0.15
           + (100 - (s - min(s) OVER m) / nullif(max(s) OVER m - min(s) OVER m, 0) * 100) * 0.10
               AS score
    FROM earlier
    WINDOW m AS (PARTITION BY market_id)
)
SELECT market_id, observation_date, round(score * 10) / 10 AS earlier_index, current_index,
       round((current_index - earlier_index) * 10) / 10 + 0.0 AS change
FROM rescored
