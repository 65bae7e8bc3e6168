SELECT *, null_source + null_observation_date + null_geography + null_unit + null_region_id = 0
              AS accepted
FROM (
    SELECT load_id, count(*) AS row_count, count(DISTINCT region_id) AS region_count,
           count(*) - count(source) AS null_source,
           count(*) - count(observation_date) AS null_observation_date,
           count(*) - count(geography) AS null_geography,
           count(*) - count(unit) AS null_unit,
           count(*) - count(region_id) AS null_region_id
    FROM (SELECT DISTINCT * FROM rent_updates)
    GROUP BY load_id
)
