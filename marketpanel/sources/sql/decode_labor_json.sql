-- uses: labor_observations
SELECT * EXCLUDE (series_position) FROM labor_observations
