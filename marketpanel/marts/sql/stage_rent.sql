SELECT * EXCLUDE (source) RENAME (region_name AS zip_code, value AS asking_rent_usd) FROM raw_rent
