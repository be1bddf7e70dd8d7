SELECT f.date_key, f.store_key, f.product_key, f.customer_key, f.quantity_sold,
       p.list_price_usd * f.quantity_sold AS gross,
       p.list_price_usd * f.quantity_sold / nullif(1 + s.tax_rate, 0) AS net,
       p.list_price_usd * f.quantity_sold * s.tax_rate AS vat,
       p.cost_of_goods_usd * f.quantity_sold AS cost,
       d.date, d.day_of_week, d.day AS date_day, d.month AS date_month, d.year AS date_year,
       d.season AS date_season,
       (year(d.date) + CASE WHEN month(d.date) >= 6 THEN 1 ELSE 0 END)::INT AS fiscal_year,
       c.city AS customer_location, c.loyalty_segment AS customer_loyalty_segment,
       c.channel_preference AS customer_channel_preference,
       p.product_name, p.product_category, p.product_subcategory,
       s.store_name, s.store_type, s.city AS store_city, s.is_online AS store_online,
       s.latitude AS store_latitude, s.longitude AS store_longitude
FROM fact_coffee_sales f
JOIN dim_product p ON p.product_key = f.product_key
JOIN dim_store s ON s.store_key = f.store_key
LEFT JOIN dim_date d ON d.date_key = f.date_key
LEFT JOIN (SELECT DISTINCT * FROM dim_customer) c ON c.customer_key = f.customer_key
