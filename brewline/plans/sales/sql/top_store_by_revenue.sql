WITH lines AS (
    -- include brewline.plans.sales/priced_lines
), stores AS (
    SELECT fiscal_year, store_online, store_key, store_name, round(sum(gross), 6) AS total_gross_revenue_usd
    FROM lines WHERE date IS NOT NULL AND gross IS NOT NULL GROUP BY ALL
)
SELECT * FROM stores
QUALIFY row_number() OVER (
    PARTITION BY fiscal_year, store_online ORDER BY total_gross_revenue_usd DESC, store_name, store_key
) = 1
