WITH lines AS (
    -- include brewline.plans.sales/priced_lines
)
SELECT date_key, store_key, product_key, customer_key, quantity_sold, gross AS gross_revenue_usd,
       net AS net_revenue_usd, vat AS vat_usd, cost AS cost_of_goods_usd
FROM lines
