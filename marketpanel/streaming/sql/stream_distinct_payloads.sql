SELECT first(payload_id ORDER BY landed_at, payload_id) AS payload_id, feed, request_key,
       count(*) AS deliveries, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM api_payloads
WHERE http_status = 200 AND body IS NOT NULL
GROUP BY feed, request_key, body
