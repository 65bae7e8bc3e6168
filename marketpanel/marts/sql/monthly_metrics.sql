-- uses: calendar, monthly_median, pivot_labor, pivot_survey, pivot_sales
SELECT *
FROM (
    SELECT market_id, unnest((SELECT list(observation_date) FROM calendar)) AS observation_date
    FROM markets
)
LEFT JOIN (
    SELECT observation_date, max(value) AS national_cpi_index FROM raw_cpi GROUP BY ALL
) USING (observation_date)
LEFT JOIN (
    SELECT market_id, observation_date, max(value) AS metro_permit_count FROM raw_permits GROUP BY ALL
) USING (market_id, observation_date)
LEFT JOIN pivot_sales USING (market_id, observation_date)
LEFT JOIN pivot_labor USING (market_id, observation_date)
LEFT JOIN pivot_survey USING (market_id, observation_date)
LEFT JOIN monthly_median USING (market_id, observation_date)
