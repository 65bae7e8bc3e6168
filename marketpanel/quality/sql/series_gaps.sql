-- uses: stacked_series
SELECT table_name, market_id, code, metric_name,
       CAST(month + INTERVAL 1 MONTH AS DATE) AS gap_start,
       CAST(next_month - INTERVAL 1 MONTH AS DATE) AS gap_end,
       CAST(date_diff('month', month, next_month) - 1 AS INTEGER) AS missing_months
FROM (
    SELECT *, date_trunc('month', observation_date) AS month,
           date_trunc('month', lead(observation_date) OVER series) AS next_month
    FROM stacked_series
    WHERE value IS NOT NULL
    WINDOW series AS (PARTITION BY table_name, market_id, code, metric_name ORDER BY observation_date)
)
WHERE date_diff('month', month, next_month) > 1
