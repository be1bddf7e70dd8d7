WITH lines AS (
    -- include brewline.plans.sales/priced_lines
)
SELECT date_year, date_month, sum(gross) - sum(cost) - sum(vat) AS total_profit_usd
FROM lines
WHERE fiscal_year = 2023
GROUP BY ALL
