-- uses: decode_series_json
SELECT DISTINCT ON (series_id, observation_date) * EXCLUDE (payload_id, position)
FROM (
    SELECT * FROM raw_cpi
    UNION ALL BY NAME
    SELECT *, 'National' AS geography FROM decode_series_json WHERE source = 'cpi'
)
ORDER BY payload_id IS NULL, loaded_at DESC, payload_id DESC, position DESC
