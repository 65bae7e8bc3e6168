-- uses: monthly_metrics
SELECT market_id, observation_date,
       last_value(COLUMNS([
           'national_cpi_index', 'metro_permit_count', 'metro_median_sale_price', 'metro_inventory',
           'county_unemployment_rate', 'county_labor_force_count', 'county_median_household_income',
           'county_median_gross_rent', 'zip_median_asking_rent_usd'
       ]) IGNORE NULLS) OVER (PARTITION BY market_id ORDER BY observation_date)
FROM monthly_metrics
