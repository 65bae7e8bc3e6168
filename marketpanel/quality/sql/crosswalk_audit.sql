WITH listed AS (
    SELECT market_id, feed, code, count(*) AS listings
    FROM market_codes
    WHERE feed IN ('permits', 'labor', 'rent', 'survey')
    GROUP BY ALL
), stored AS (
    SELECT market_id, feed, code, count(*) AS stored_rows
    FROM (
        SELECT market_id, 'permits' AS feed, series_id AS code FROM raw_permits
        UNION ALL SELECT market_id, 'labor', series_id FROM raw_labor
        UNION ALL SELECT market_id, 'rent', region_name FROM raw_rent
        UNION ALL SELECT market_id, 'survey', geography FROM raw_survey
    )
    GROUP BY ALL
)
SELECT market_id, feed, code,
       CASE WHEN s.stored_rows IS NULL THEN 'no_data'
            WHEN l.listings IS NULL THEN 'not_listed'
            ELSE 'matched'
       END AS status,
       coalesce(l.listings, 0) AS listings, coalesce(s.stored_rows, 0) AS stored_rows,
       count(l.listings) OVER (PARTITION BY feed, code) AS markets_listing
FROM listed AS l FULL JOIN stored AS s USING (market_id, feed, code)
WHERE code IS NOT NULL
