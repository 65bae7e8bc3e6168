-- uses: labor_report
WITH fits AS (
    SELECT market_id,
           CAST(date_diff('month', l.observation_date, r.observation_date) AS INTEGER) AS lead_months,
           count(*) AS pair_count, corr(l.value, r.value) AS correlation
    FROM labor_report AS r JOIN labor_report AS l USING (market_id)
    WHERE r.series = 'rent_yoy' AND l.series = 'labor_yoy' AND lead_months BETWEEN -12 AND 12
    GROUP BY ALL
    HAVING count(*) >= 24 AND count(DISTINCT l.value) > 1 AND count(DISTINCT r.value) > 1
)
SELECT * EXCLUDE (best),
       row_number() OVER (PARTITION BY market_id ORDER BY correlation < best - 1e-9, lead_months) = 1
           AS is_best
FROM (SELECT *, max(correlation) OVER (PARTITION BY market_id) AS best FROM fits)
