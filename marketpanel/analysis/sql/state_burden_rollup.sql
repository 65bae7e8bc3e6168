-- uses: monthly_metrics, rent_burden
SELECT ['state_year', 'state', 'year', 'total'][grouping(state, calendar_year) + 1] AS level,
       coalesce(state, 'all') AS state_code, CAST(coalesce(calendar_year, 0) AS INTEGER) AS year,
       count(DISTINCT market_id) AS market_count, count(*) AS market_months,
       count(*) FILTER (is_above_30_pct_threshold) AS months_above_30,
       median(rent_burden_pct) AS median_burden_pct,
       sum(rent_burden_pct * workers) / sum(workers) AS weighted_burden_pct
FROM (
    SELECT b.*, coalesce(state_code, 'unknown') AS state, year(observation_date) AS calendar_year,
           if(county_labor_force_count > 0, county_labor_force_count, NULL) AS workers
    FROM rent_burden AS b
    JOIN monthly_metrics USING (market_id, observation_date)
    JOIN markets USING (market_id)
    WHERE rent_burden_pct IS NOT NULL
)
GROUP BY CUBE (state, calendar_year)
HAVING count(*) > 0
