WITH lines AS (
    -- include brewline.plans.sales/priced_lines
)
SELECT store_key, product_category, count(*) AS total_orders,
       sum(quantity_sold)::BIGINT AS total_quantity_sold, round(sum(gross), 6) AS total_gross_revenue_usd,
       round(sum(gross) - sum(cost) - sum(vat), 6) AS total_profit_usd
FROM lines
WHERE date BETWEEN DATE '2026-06-22' AND DATE '2026-07-21'
GROUP BY ALL
