SELECT * EXCLUDE (source) RENAME (value AS permit_count) FROM raw_permits
