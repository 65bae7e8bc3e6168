SELECT * EXCLUDE (source, month)
         REPLACE (make_date(year(observation_date), month, 1) AS observation_date)
         RENAME (variable_name AS metric_name, value AS metric_value),
       month > 1 AS is_forward_filled
FROM (SELECT *, unnest(range(1, 13)) AS month FROM raw_survey)
