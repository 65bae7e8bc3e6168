-- uses: decode_survey_matrix, market_listings
SELECT DISTINCT ON (market_id, survey_year, geography, variable_code)
       * EXCLUDE (payload_id, position)
FROM (
    SELECT * FROM raw_survey
    UNION ALL BY NAME
    SELECT d.*, market_id
    FROM decode_survey_matrix AS d JOIN market_listings ON feed = source AND code = geography
)
ORDER BY payload_id IS NULL, loaded_at DESC, payload_id DESC, position DESC
