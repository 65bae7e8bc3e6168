SELECT market_id, region_id, observation_date, value, median(value) OVER peers AS market_median,
       (value - market_median) / nullif(market_median, 0) * 100 AS premium_pct,
       rank() OVER (peers ORDER BY value DESC) AS rent_rank, count(*) OVER peers AS peer_count
FROM raw_rent
WHERE value IS NOT NULL
WINDOW peers AS (PARTITION BY market_id, date_trunc('month', observation_date))
