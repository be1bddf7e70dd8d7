WITH lines AS (
    -- include brewline.plans.sales/priced_lines
)
SELECT fiscal_year, store_online, sum(gross) AS total_gross_revenue_usd
FROM lines
WHERE date IS NOT NULL AND NOT store_online
GROUP BY ALL
ORDER BY fiscal_year
