-- The last update of each rent observation.
SELECT *
FROM rent_updates
WHERE region_id IS NOT NULL AND observation_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY market_id, region_id, observation_date ORDER BY loaded_at DESC, update_id DESC
) = 1
