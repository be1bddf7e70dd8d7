WITH store_days AS (
    -- include brewline.plans.demand/store_day_factors
)
SELECT store_key, date_key, total_factor, planned_lines FROM store_days
