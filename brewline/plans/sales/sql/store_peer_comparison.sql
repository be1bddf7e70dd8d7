WITH lines AS (
    -- include brewline.plans.sales/priced_lines
), stores AS (
    SELECT store_key, store_name, round(sum(gross), 6) AS revenue FROM lines WHERE gross IS NOT NULL GROUP BY ALL
)
SELECT store_key, store_name, revenue AS total_gross_revenue_usd,
       rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
       revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share,
       round(revenue - (SELECT avg(revenue) FROM stores o WHERE o.store_key <> s.store_key), 6) AS gap_to_others_usd
FROM stores s
