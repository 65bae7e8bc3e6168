SELECT market_id, observation_date,
       max(value) FILTER (metric_name = 'median_sale_price') AS metro_median_sale_price,
       max(value) FILTER (metric_name = 'median_list_price') AS metro_median_list_price,
       max(value) FILTER (metric_name = 'homes_sold') AS metro_homes_sold,
       max(value) FILTER (metric_name = 'inventory') AS metro_inventory,
       max(value) FILTER (metric_name = 'median_dom') AS metro_median_days_on_market,
       max(value) FILTER (metric_name = 'avg_sale_to_list') AS metro_avg_sale_to_list_ratio
FROM raw_sales
GROUP BY ALL
