-- uses: decode_series_json, market_listings
SELECT DISTINCT ON (market_id, series_id, observation_date) * EXCLUDE (payload_id, position)
FROM (
    SELECT * FROM raw_permits
    UNION ALL BY NAME
    SELECT d.*, market_id, market_name AS geography
    FROM decode_series_json AS d JOIN market_listings ON feed = source AND code = series_id
    WHERE source = 'permits'
)
ORDER BY payload_id IS NULL, loaded_at DESC, payload_id DESC, position DESC
