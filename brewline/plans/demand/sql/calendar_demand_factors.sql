WITH store_days AS (
    -- include brewline.plans.demand/store_day_factors
)
SELECT store_key, date, holiday_factor, weekday_factor, season_factor FROM store_days
