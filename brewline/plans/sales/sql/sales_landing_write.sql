SELECT store_key, count(*) AS line_count, sum(quantity_sold)::BIGINT AS quantity_sold,
       min(landed_ts) AS first_landed_ts, max(landed_ts) AS last_landed_ts
FROM fact_coffee_sales
GROUP BY store_key
