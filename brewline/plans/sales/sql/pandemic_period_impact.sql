WITH lines AS (
    -- include brewline.plans.sales/priced_lines
), dated AS (
    SELECT *, CASE WHEN date < DATE '2020-03-01' THEN 'before'
                   WHEN date > DATE '2022-12-31' THEN 'after' ELSE 'during' END AS period
    FROM lines WHERE date IS NOT NULL
), periods AS (
    SELECT period, count(DISTINCT date) AS trading_days FROM dated GROUP BY period
), rates AS (
    SELECT store_online, product_category, period, trading_days, sum(gross) / trading_days AS daily_revenue_usd
    FROM dated JOIN periods USING (period)
    GROUP BY store_online, product_category, period, trading_days
)
SELECT r.*, r.daily_revenue_usd / nullif(b.daily_revenue_usd, 0) AS ratio_to_before
FROM rates r
LEFT JOIN rates b ON b.period = 'before' AND b.store_online = r.store_online
                 AND b.product_category IS NOT DISTINCT FROM r.product_category
