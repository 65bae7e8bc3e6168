SELECT market_id, month AS observation_date, count(*) AS value_count,
       count(DISTINCT region_name) AS zip_count, quantile_cont(value, 0.1) AS p10,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.9) AS p90,
       if(min(value) = max(value), 0,
          2 * sum(place * value) / (count(*) * sum(value)) - (count(*) + 1) / count(*)) AS gini
FROM (
    SELECT market_id, CAST(date_trunc('month', observation_date) AS DATE) AS month, region_name,
           value, row_number() OVER (PARTITION BY market_id, month ORDER BY value) AS place
    FROM raw_rent
    WHERE value > 0
)
GROUP BY market_id, month
