WITH settings AS (
    SELECT s.*, d.date, d.date_key, d.year, d.month, d.is_us_public_holiday,
           coalesce(shock_start, DATE '2020-03-01') AS began,
           d.date - coalesce(shock_start, DATE '2020-03-01') AS elapsed,
           coalesce(shock_depth, 0.8) AS depth, coalesce(nullif(shock_sigma, 0), 100) AS sigma,
           greatest(d.date - coalesce(recovery_start, DATE '2023-06-01'), 0) AS recovering,
           coalesce(recovery_rate, 0.003) AS rate
    FROM dim_store s
    JOIN dim_date d ON d.date BETWEEN coalesce(open_date, d.date) AND coalesce(close_date, d.date)
), factors AS (
    SELECT store_key, date, date_key, year, month, base_volume,
           (CASE WHEN is_us_public_holiday THEN 0 ELSE 1 END)::DOUBLE AS holiday_factor,
           coalesce(weekday_weights[isodow(date)], [0.95, 1.00, 1.05, 1.05, 1.10, 1.20, 1.10][isodow(date)])::DOUBLE
               AS weekday_factor,
           [0.95, 1.00, 1.10, 0.98][month(date) % 12 // 3 + 1]::DOUBLE AS season_factor,
           pow(1 + coalesce(monthly_growth_pct, 1) / 100, greatest(datediff('month', DATE '2010-01-01', date), 0))
               AS growth_factor,
           CASE WHEN open_date IS NOT NULL AND ramp_months >= 1
                THEN least((datediff('month', open_date, date) + 1) / ramp_months, 1) ELSE 1 END AS launch_ramp_factor,
           CASE WHEN elapsed >= 0 THEN elapsed::INT END AS days_since_shock,
           CASE WHEN elapsed >= 0 AND shock_end IS NOT NULL THEN elapsed / greatest(shock_end - began, 1) END
               AS shock_progress,
           CASE WHEN elapsed < 0 THEN 1 ELSE least(1.2, greatest(0.1,
               1 - depth * exp(-pow(elapsed, 2) / (2 * sigma * sigma)) + depth * (1 - exp(-rate * recovering))
           )) END AS shock_factor
    FROM settings
)
SELECT *, holiday_factor * weekday_factor * season_factor * growth_factor * launch_ramp_factor * shock_factor
              AS total_factor,
       TRY_CAST(trunc(round(base_volume * total_factor * 0.9, 6)) AS INT) AS planned_lines
FROM factors
