WITH numbered AS (
    SELECT *, row_number() OVER (
        ORDER BY landed_ts, store_key, date_key, txn_seq, product_key, customer_key, quantity_sold
    ) <= 20 AS patched
    FROM fact_coffee_sales
)
SELECT * REPLACE (CASE WHEN patched THEN -1 ELSE quantity_sold END AS quantity_sold) FROM numbered
