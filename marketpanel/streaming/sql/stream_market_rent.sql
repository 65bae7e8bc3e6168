-- uses: merged_rent
SELECT market_id, CAST(date_trunc('month', observation_date) AS DATE) AS observation_date,
       median(value) AS median_rent, count(DISTINCT region_name) AS zip_count
FROM merged_rent
GROUP BY 1, 2
HAVING count(update_id) > 0
