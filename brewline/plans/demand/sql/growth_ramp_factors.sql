WITH store_days AS (
    -- include brewline.plans.demand/store_day_factors
)
SELECT store_key, date, growth_factor, launch_ramp_factor FROM store_days
