WITH store_days AS (
    -- include brewline.plans.demand/store_day_factors
), planned AS (
    SELECT store_key, year, month, sum(planned_lines)::BIGINT AS planned_lines FROM store_days GROUP BY ALL
), sold AS (
    SELECT store_key, year, month, count(*) AS lines
    FROM fact_coffee_sales JOIN dim_date USING (date_key) JOIN dim_store USING (store_key)
    GROUP BY ALL
)
SELECT store_key, year AS date_year, month AS date_month, planned_lines, coalesce(lines, 0) AS actual_lines,
       actual_lines - planned_lines AS difference, actual_lines / nullif(planned_lines, 0) AS attainment
FROM planned FULL JOIN sold USING (store_key, year, month)
