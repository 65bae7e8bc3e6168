SELECT * EXCLUDE (source) RENAME (value AS cpi_index) FROM raw_cpi
