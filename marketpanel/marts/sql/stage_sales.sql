SELECT * EXCLUDE (source) RENAME (value AS metric_value) FROM raw_sales
