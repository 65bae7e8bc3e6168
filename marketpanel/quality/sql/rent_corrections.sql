-- uses: rent_outliers
SELECT market_id, region_id, observation_date, value, expected,
       CASE WHEN value <= 0 THEN 'not_a_rent'
            WHEN abs(ratio / 10 - 1) <= 0.25 THEN 'ten_times_too_high'
            WHEN abs(ratio * 10 - 1) <= 0.25 THEN 'ten_times_too_low'
            ELSE 'unexplained'
       END AS diagnosis,
       CASE diagnosis WHEN 'ten_times_too_high' THEN value / 10
                      WHEN 'ten_times_too_low' THEN value * 10
                      WHEN 'unexplained' THEN value
       END AS corrected_value
FROM rent_outliers
