WITH lines AS (
    -- include brewline.plans.sales/priced_lines
), daily AS (
    SELECT store_key, date, sum(gross) AS gross FROM lines WHERE date IS NOT NULL GROUP BY ALL
)
SELECT today.store_key, today.date, round(today.gross, 6) AS total_gross_revenue_usd,
       round(yesterday.gross, 6) AS total_gross_revenue_usd_previous_day,
       round(today.gross - yesterday.gross, 6) AS total_gross_revenue_usd_previous_day_diff
FROM daily today
LEFT JOIN daily yesterday ON yesterday.store_key = today.store_key AND yesterday.date = today.date - 1
