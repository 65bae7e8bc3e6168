WITH surrounded AS (
    SELECT market_id, region_id, observation_date, value,
           list_sort(list(value) OVER (
               PARTITION BY market_id, region_id ORDER BY observation_date
               ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW
           )) AS near
    FROM raw_rent
    WHERE value IS NOT NULL
), expectations AS (
    SELECT * EXCLUDE (near), (near[(len(near) + 1) // 2] + near[len(near) // 2 + 1]) / 2 AS expected
    FROM surrounded
    WHERE len(near) >= 3
)
SELECT *, value / expected AS ratio
FROM expectations
WHERE expected > 0 AND (value > 2 * expected OR value < expected / 2)
