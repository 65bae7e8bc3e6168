-- uses: calendar, zip_rents
WITH rents AS (
    SELECT * FROM zip_rents WHERE month IN (SELECT observation_date FROM calendar)
), grid AS (
    SELECT *, unnest((SELECT list(observation_date) FROM calendar)) AS month
    FROM (SELECT DISTINCT market_id, region_id FROM rents)
)
SELECT g.market_id, g.region_id, g.month AS observation_date,
       if(b.month = g.month, b.rent, NULL) AS rent, b.rent AS carried_rent,
       CAST(date_diff('month', b.month, g.month) AS INTEGER) AS months_stale,
       if(b.month = g.month, b.rent,
          b.rent + (a.rent - b.rent) * months_stale / date_diff('month', b.month, a.month))
           AS interpolated_rent
FROM grid AS g
ASOF LEFT JOIN rents AS b
    ON g.market_id = b.market_id AND g.region_id = b.region_id AND g.month >= b.month
ASOF LEFT JOIN rents AS a
    ON g.market_id = a.market_id AND g.region_id = a.region_id AND g.month < a.month
