SELECT update_id, load_id, market_id, region_id, observation_date, value, loaded_at,
       count(*) OVER same_key AS copies
FROM rent_updates
WINDOW same_key AS (PARTITION BY load_id, market_id, region_id, observation_date)
QUALIFY row_number() OVER (same_key ORDER BY update_id DESC) = 1
