-- uses: monthly_metrics
SELECT * FROM monthly_metrics ORDER BY market_id, observation_date
