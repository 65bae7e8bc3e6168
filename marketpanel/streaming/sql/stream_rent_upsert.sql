-- uses: merged_rent
SELECT market_id, region_id, observation_date, region_name, value, loaded_at, update_id
FROM merged_rent
