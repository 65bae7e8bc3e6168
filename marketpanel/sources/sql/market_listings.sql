-- The codes that known markets list.
SELECT DISTINCT market_id, market_name, feed, code FROM market_codes JOIN markets USING (market_id)
