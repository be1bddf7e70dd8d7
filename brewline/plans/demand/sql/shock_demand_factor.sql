WITH store_days AS (
    -- include brewline.plans.demand/store_day_factors
)
SELECT store_key, date, days_since_shock, shock_progress, shock_factor FROM store_days
