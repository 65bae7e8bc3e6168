WITH RECURSIVE listings AS (
    SELECT DISTINCT * FROM market_codes SEMI JOIN markets USING (market_id) WHERE code <> ''
), links AS (
    SELECT DISTINCT a.market_id, b.market_id AS other
    FROM listings AS a JOIN listings AS b USING (feed, code)
    WHERE a.market_id <> b.market_id
), reachable AS (
    SELECT market_id, market_id AS other FROM markets
    UNION
    SELECT reachable.market_id, links.other
    FROM reachable JOIN links ON links.market_id = reachable.other
)
SELECT market_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.market_id = reachable.market_id) AS direct_links
FROM reachable
GROUP BY market_id
