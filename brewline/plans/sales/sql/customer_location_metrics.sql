WITH lines AS (
    -- include brewline.plans.sales/priced_lines
)
SELECT customer_location, customer_channel_preference, day_of_week IN (6, 7) AS on_weekend,
       count(*) AS total_orders, sum(quantity_sold)::BIGINT AS total_quantity_sold,
       sum(gross) AS total_gross_revenue_usd, sum(net) AS total_net_revenue_usd
FROM lines
WHERE NOT store_online
GROUP BY ALL
