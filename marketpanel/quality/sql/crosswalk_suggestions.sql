-- uses: crosswalk_audit
SELECT DISTINCT ON (market_id, feed, listed.code)
       market_id, feed, listed.code AS listed_code, stored.code AS suggested_code,
       stored.stored_rows, stored.listings > 0 AS already_listed
FROM crosswalk_audit AS listed JOIN crosswalk_audit AS stored USING (market_id, feed)
WHERE listed.stored_rows = 0 AND stored.stored_rows > 0
  AND ltrim(lower(trim(listed.code, ' ')), '0') = ltrim(lower(trim(stored.code, ' ')), '0')
ORDER BY stored.stored_rows DESC, stored.code DESC
