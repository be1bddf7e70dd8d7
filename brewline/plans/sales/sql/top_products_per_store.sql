WITH lines AS (
    -- include brewline.plans.sales/priced_lines
), profits AS (
    SELECT store_key, product_key, product_name, round(sum(gross) - sum(cost) - sum(vat), 6) AS total_profit_usd
    FROM lines GROUP BY ALL
)
SELECT store_key,
       row_number() OVER (PARTITION BY store_key ORDER BY total_profit_usd DESC, product_key)::INT AS profit_rank,
       product_key, product_name, total_profit_usd
FROM profits
WHERE total_profit_usd IS NOT NULL
QUALIFY profit_rank <= 3
