-- uses: zip_rents
WITH months AS (
    SELECT market_id,
           CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM zip_rents
    GROUP BY market_id
), links AS (
    SELECT r.market_id, r.month, count(*) AS pairs, median(r.rent / p.rent) AS ratio
    FROM zip_rents AS r
    JOIN zip_rents AS p
        ON p.market_id = r.market_id AND p.region_id = r.region_id
        AND p.month = r.month - INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT market_id, month AS observation_date, coalesce(pairs, 0) AS matched, coalesce(ratio, 1) AS link,
       100 * product(coalesce(ratio, 1)) OVER (PARTITION BY market_id ORDER BY month) AS rent_index
FROM months LEFT JOIN links USING (market_id, month)
