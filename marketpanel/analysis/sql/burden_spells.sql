-- uses: rent_burden
WITH flagged AS (
    SELECT *, coalesce(date_diff('month', lag(observation_date) OVER market, observation_date), 2) > 1
                  AS starts_spell
    FROM rent_burden
    WHERE is_above_30_pct_threshold
    WINDOW market AS (PARTITION BY market_id ORDER BY observation_date)
), spells AS (
    SELECT *, count_if(starts_spell) OVER (PARTITION BY market_id ORDER BY observation_date) AS spell
    FROM flagged
)
SELECT market_id, min(observation_date) AS start_month, max(observation_date) AS end_month,
       CAST(count(*) AS INTEGER) AS months, max(rent_burden_pct) AS peak_burden_pct,
       first(observation_date ORDER BY rent_burden_pct DESC, observation_date) AS peak_month,
       max(observation_date) = newest AS is_ongoing
FROM spells
JOIN (SELECT market_id, max(observation_date) AS newest FROM rent_burden GROUP BY ALL) USING (market_id)
GROUP BY market_id, spell, newest
