-- uses: labor_observations, market_listings
SELECT DISTINCT ON (market_id, series_id, observation_date)
       * EXCLUDE (payload_id, series_position, position)
FROM (
    SELECT * FROM raw_labor
    UNION ALL BY NAME
    SELECT d.*, market_id, market_name AS geography
    FROM labor_observations AS d JOIN market_listings ON feed = source AND code = series_id
)
ORDER BY payload_id IS NULL, loaded_at DESC, payload_id DESC, series_position DESC, position DESC
