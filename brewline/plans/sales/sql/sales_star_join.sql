WITH lines AS (
    -- include brewline.plans.sales/priced_lines
)
SELECT date, day_of_week, date_day, date_month, date_year, date_season, customer_location,
       customer_loyalty_segment, customer_channel_preference, product_name, product_category,
       product_subcategory, store_name, store_type, store_city, store_online, store_latitude,
       store_longitude, quantity_sold, gross AS gross_revenue_usd
FROM lines
