WITH members AS (
    SELECT 'dim_date' AS dimension, date_key AS k FROM dim_date
    UNION ALL SELECT 'dim_store', store_key FROM dim_store
    UNION ALL SELECT 'dim_product', product_key FROM dim_product
    UNION ALL SELECT 'dim_customer', customer_key FROM dim_customer
), uses AS (
    SELECT 'dim_date' AS dimension, date_key AS k FROM fact_coffee_sales
    UNION ALL SELECT 'dim_store', store_key FROM fact_coffee_sales
    UNION ALL SELECT 'dim_product', product_key FROM fact_coffee_sales
    UNION ALL SELECT 'dim_customer', customer_key FROM fact_coffee_sales
), per_key AS (
    SELECT *
    FROM (SELECT dimension, k, count(*) AS copies FROM members GROUP BY ALL)
    FULL JOIN (SELECT dimension, k, count(*) AS lines FROM uses GROUP BY ALL) USING (dimension, k)
)
SELECT dimension, coalesce(sum(copies), 0)::BIGINT AS dimension_rows,
       count(*) FILTER (copies > 1) AS repeated_keys,
       count(*) FILTER (copies > 0 AND lines IS NULL) AS unused_keys,
       coalesce(sum(lines) FILTER (k IS NULL), 0)::BIGINT AS null_key_lines,
       coalesce(sum(lines) FILTER (k IS NOT NULL AND copies IS NULL), 0)::BIGINT AS unmatched_lines,
       coalesce(sum(lines * (copies - 1)), 0)::BIGINT AS surplus_lines
FROM (VALUES ('dim_date'), ('dim_store'), ('dim_product'), ('dim_customer')) AS wanted(dimension)
LEFT JOIN per_key USING (dimension)
GROUP BY dimension
