-- uses: rent_burden
WITH ranked AS (
    SELECT market_id, observation_date, rent_burden_pct,
           rank() OVER (PARTITION BY observation_date ORDER BY rent_burden_pct DESC) AS national_rank,
           if(state_code IS NULL, NULL, rank() OVER (
               PARTITION BY observation_date, state_code ORDER BY rent_burden_pct DESC
           )) AS state_rank,
           count(*) OVER (PARTITION BY observation_date) AS market_count
    FROM rent_burden JOIN markets USING (market_id)
    WHERE rent_burden_pct IS NOT NULL
)
SELECT now.*, old.national_rank - now.national_rank AS rank_change_12m
FROM ranked AS now
LEFT JOIN ranked AS old
    ON old.market_id = now.market_id AND old.observation_date = now.observation_date - INTERVAL 1 YEAR
