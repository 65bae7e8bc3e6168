-- uses: decode_rent_csv, market_listings
SELECT DISTINCT ON (market_id, region_id, observation_date) * EXCLUDE (file_id, position)
FROM (
    SELECT * FROM raw_rent
    UNION ALL BY NAME
    SELECT d.*, market_id, market_name AS geography
    FROM decode_rent_csv AS d JOIN market_listings ON feed = source AND code = region_name
)
ORDER BY file_id IS NULL, loaded_at DESC, file_id DESC, position DESC
