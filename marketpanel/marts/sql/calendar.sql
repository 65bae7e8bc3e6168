-- The months that the marts cover.
SELECT CAST(month AS DATE) AS observation_date
FROM generate_series(DATE '2015-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS months (month)
