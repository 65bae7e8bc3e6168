-- uses: merged_rent
SELECT * EXCLUDE (update_id) FROM merged_rent
