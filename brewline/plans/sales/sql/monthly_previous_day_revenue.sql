WITH lines AS (
    -- include brewline.plans.sales/priced_lines
), daily AS (
    SELECT store_key, date, sum(gross) AS gross FROM lines GROUP BY ALL
), monthly AS (
    SELECT store_key, date_year, date_month, sum(gross) AS gross, max(date) AS last_day
    FROM lines WHERE date IS NOT NULL GROUP BY ALL
)
SELECT m.store_key, m.date_year, m.date_month, round(m.gross, 6) AS total_gross_revenue_usd,
       round(d.gross, 6) AS total_gross_revenue_usd_previous_day,
       round(m.gross - d.gross, 6) AS total_gross_revenue_usd_previous_day_diff
FROM monthly m
LEFT JOIN daily d ON d.store_key = m.store_key AND d.date = m.last_day - 1
