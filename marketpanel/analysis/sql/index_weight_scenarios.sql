-- uses: index_scores
SELECT market_id, scenario, avg(score) AS mean_index, arg_max(score, observation_date) AS latest_index,
       max(abs(score - standard)) AS max_abs_shift
FROM (
    SELECT market_id, observation_date,
           burden * 0.50 + cpi * 0.25 + income * 0.15 + supply * 0.10 AS standard,
           unnest(['standard', 'equal', 'burden_heavy', 'supply_heavy']) AS scenario,
           unnest([
               burden * 0.50 + cpi * 0.25 + income * 0.15 + supply * 0.10,
               burden * 0.25 + cpi * 0.25 + income * 0.25 + supply * 0.25,
               burden * 0.70 + cpi * 0.10 + income * 0.10 + supply * 0.10,
               burden * 0.30 + cpi * 0.15 + income * 0.15 + supply * 0.40
           ]) AS score
    FROM index_scores
)
WHERE standard IS NOT NULL
GROUP BY market_id, scenario
