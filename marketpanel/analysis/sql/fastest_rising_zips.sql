-- uses: zip_rents
SELECT state_code, year,
       CAST(row_number() OVER (
           PARTITION BY state_code, year ORDER BY growth_pct DESC, market_id, region_id
       ) AS INTEGER) AS position,
       market_id, region_id, rent, growth_pct
FROM (
    SELECT r.*, CAST(year(r.month) AS INTEGER) AS year, (r.rent - p.rent) / p.rent * 100 AS growth_pct
    FROM zip_rents AS r
    JOIN zip_rents AS p
        ON p.market_id = r.market_id AND p.region_id = r.region_id
        AND p.month = r.month - INTERVAL 1 YEAR
    WHERE month(r.month) = 12
)
JOIN markets USING (market_id)
WHERE state_code IS NOT NULL
QUALIFY position <= 10
