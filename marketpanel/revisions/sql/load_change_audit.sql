-- uses: dedupe_keep_last
WITH compared AS (
    SELECT load_id, observation_date, u.value,
           row_number() OVER history > 1 OR r.market_id IS NOT NULL AS known,
           if(row_number() OVER history > 1, lag(u.value) OVER history, r.value) AS previous
    FROM dedupe_keep_last AS u LEFT JOIN raw_rent AS r USING (market_id, region_id, observation_date)
    WHERE region_id IS NOT NULL AND observation_date IS NOT NULL
    WINDOW history AS (
        PARTITION BY market_id, region_id, observation_date ORDER BY u.loaded_at, update_id
    )
), marked AS (
    SELECT *, known AND value IS DISTINCT FROM previous AS differs FROM compared
)
SELECT load_id, count(*) FILTER (NOT known) AS inserted, count(*) FILTER (differs) AS changed,
       count(*) FILTER (known AND NOT differs) AS unchanged,
       min(observation_date) FILTER (differs) AS oldest_changed,
       max(abs(value - previous)) FILTER (differs) AS max_abs_change
FROM marked
GROUP BY load_id
