WITH store_days AS (
    -- include brewline.plans.demand/store_day_factors
), seasons(place, season, fallback) AS (
    VALUES (0, 'winter', 0.95), (1, 'spring', 1.00), (2, 'summer', 1.10), (3, 'autumn', 0.98)
), sold AS (
    SELECT store_key, date, count(*) AS lines FROM fact_coffee_sales JOIN dim_date USING (date_key) GROUP BY ALL
), cells AS (
    SELECT store_key, month(date) % 12 // 3 AS place, coalesce(lines, 0) AS lines
    FROM store_days LEFT JOIN sold USING (store_key, date)
    WHERE holiday_factor = 1 AND date BETWEEN (SELECT min(date) FROM sold) AND (SELECT max(date) FROM sold)
), weights AS (
    SELECT store_key, place, season, coalesce(days, 0) AS observed_days,
           coalesce(in_season / nullif(all_year, 0), fallback::DOUBLE) AS season_weight
    FROM (SELECT store_key, seasons.* FROM dim_store, seasons)
    LEFT JOIN (SELECT store_key, place, count(*) AS days, avg(lines) AS in_season FROM cells GROUP BY ALL)
        USING (store_key, place)
    LEFT JOIN (SELECT store_key, avg(lines) AS all_year FROM cells GROUP BY ALL) USING (store_key)
)
SELECT w.store_key, season, observed_days, season_weight, sum(TRY_CAST(trunc(round(base_volume * (
           holiday_factor * weekday_factor * season_weight * growth_factor * launch_ramp_factor * shock_factor
       ) * 0.9, 6)) AS INT))::BIGINT AS planned_lines
FROM weights w LEFT JOIN store_days d ON d.store_key = w.store_key AND month(date) % 12 // 3 = place
GROUP BY ALL
