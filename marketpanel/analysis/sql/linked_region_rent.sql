-- uses: linked_markets
SELECT group_id, month AS observation_date, count(*) AS zip_count,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows, median(rent) AS median_rent
FROM (
    SELECT group_id, region_name, CAST(date_trunc('month', observation_date) AS DATE) AS month,
           max(value) AS rent, count(*) AS copies
    FROM raw_rent JOIN linked_markets USING (market_id)
    WHERE value > 0 AND region_name IS NOT NULL
    GROUP BY ALL
)
GROUP BY group_id, month
