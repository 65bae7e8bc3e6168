-- uses: zip_rents
SELECT r.market_id, r.region_id, r.month AS observation_date, r.rent,
       (r.rent - q.rent) / q.rent * 100 AS growth_3m_pct,
       (r.rent - y.rent) / y.rent * 100 AS growth_12m_pct,
       r.rent / arg_min(r.rent, r.month) OVER series * 100 AS rebased,
       (r.rent - min(r.rent) OVER series)
           / nullif(max(r.rent) OVER series - min(r.rent) OVER series, 0) * 100 AS range_score
FROM zip_rents AS r
LEFT JOIN zip_rents AS q
    ON q.market_id = r.market_id AND q.region_id = r.region_id AND q.month = r.month - INTERVAL 3 MONTH
LEFT JOIN zip_rents AS y
    ON y.market_id = r.market_id AND y.region_id = r.region_id AND y.month = r.month - INTERVAL 1 YEAR
WINDOW series AS (PARTITION BY r.market_id, r.region_id)
