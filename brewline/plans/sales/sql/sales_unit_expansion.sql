SELECT date_key, store_key, txn_seq, product_key, customer_key,
       unnest(generate_series(1, quantity_sold))::INT AS unit_seq
FROM fact_coffee_sales
WHERE quantity_sold >= 1
