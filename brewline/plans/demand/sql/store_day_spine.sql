WITH days AS (
    SELECT unnest(generate_series(DATE '2027-01-01', DATE '2027-12-31', INTERVAL 1 DAY))::DATE AS date
)
SELECT store_key, date, strftime(date, '%Y%m%d')::BIGINT AS date_key, weekofyear(date)::INT AS calendar_week,
       isodow(date)::INT AS day_of_week, isodow(date) >= 6 AS is_weekend,
       CASE WHEN month(date) IN (12, 1, 2) THEN 'winter' WHEN month(date) <= 5 THEN 'spring'
            WHEN month(date) <= 8 THEN 'summer' ELSE 'autumn' END AS season,
       year(date + INTERVAL 7 MONTH)::INT AS fiscal_year,
       datediff('month', DATE '2010-01-01', date)::INT AS months_since_start
FROM dim_store
JOIN days ON date BETWEEN coalesce(open_date, date) AND coalesce(close_date, date)
