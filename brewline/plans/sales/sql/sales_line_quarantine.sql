WITH checked AS (
    SELECT f.*, concat_ws(',',
        CASE WHEN f.quantity_sold IS NULL OR f.quantity_sold < 1 THEN 'bad_quantity' END,
        CASE WHEN d.date_key IS NULL THEN 'unknown_date' END,
        CASE WHEN s.store_key IS NULL THEN 'unknown_store' END,
        CASE WHEN p.product_key IS NULL THEN 'unknown_product' END,
        CASE WHEN f.customer_key IS NOT NULL AND f.customer_key NOT IN (SELECT customer_key FROM dim_customer)
             THEN 'unknown_customer' END,
        CASE WHEN d.date < s.open_date OR d.date > s.close_date THEN 'store_inactive' END) AS failed_rules
    FROM fact_coffee_sales f
    LEFT JOIN dim_date d ON d.date_key = f.date_key
    LEFT JOIN dim_store s ON s.store_key = f.store_key
    LEFT JOIN dim_product p ON p.product_key = f.product_key
)
SELECT * FROM checked WHERE failed_rules <> ''
