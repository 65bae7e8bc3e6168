-- The rent table with all updates applied, and where each row comes from.
-- uses: winning_updates
SELECT w.* EXCLUDE (load_id), if(r.market_id IS NULL, 'inserted', 'updated') AS action
FROM winning_updates AS w LEFT JOIN raw_rent AS r USING (market_id, region_id, observation_date)
UNION ALL BY NAME
SELECT *, 'kept' AS action
FROM raw_rent ANTI JOIN winning_updates USING (market_id, region_id, observation_date)
