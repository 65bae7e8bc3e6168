SELECT * EXCLUDE (source) RENAME (unit AS metric_name, value AS metric_value) FROM raw_labor
