WITH days AS (
    SELECT unnest(generate_series(DATE '2010-01-01', DATE '2030-12-31', INTERVAL 1 DAY))::DATE AS date
)
SELECT strftime(date, '%Y%m%d')::BIGINT AS date_key, date, year(date)::INT AS year, month(date)::INT AS month,
       day(date)::INT AS day, weekofyear(date)::INT AS calendar_week, isodow(date)::INT AS day_of_week,
       strftime(date, '%a') AS day_name, isodow(date) >= 6 AS is_weekend,
       CASE WHEN month(date) IN (12, 1, 2) THEN 'winter' WHEN month(date) <= 5 THEN 'spring'
            WHEN month(date) <= 8 THEN 'summer' ELSE 'autumn' END AS season,
       strftime(date, '%m-%d') IN ('01-01', '07-04', '12-25')
           OR strftime(date, '%b %a') = 'May Mon' AND day(date) >= 25
           OR strftime(date, '%b %a') = 'Sep Mon' AND day(date) <= 7
           OR strftime(date, '%b %a') = 'Nov Thu' AND day(date) BETWEEN 22 AND 28 AS is_us_public_holiday
FROM days
WHERE date NOT IN (SELECT date FROM dim_date)
