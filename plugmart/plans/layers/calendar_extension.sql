-- The days between the calendar and the registration dates outside it.
WITH dates AS (
    SELECT DATE '1970-01-01' + (try_cast(regexp_extract(created_at, '^\d{1,10}$') AS bigint) // 86400)::int AS created
    FROM ev_registration
), days AS (
    SELECT unnest(generate_series(
        least(min(created), DATE '2020-01-01'), greatest(max(created), DATE '2030-01-01'), INTERVAL 1 DAY
    ))::date AS date FROM dates
)
SELECT date, strftime(date, '%Y%m%d')::int AS date_key, day(date)::int AS day_of_month,
    CASE WHEN day(date) IN (1, 21, 31) THEN 'st' WHEN day(date) IN (2, 22) THEN 'nd'
        WHEN day(date) IN (3, 23) THEN 'rd' ELSE 'th' END AS day_suffix,
    dayname(date) AS day_name, (dayofweek(date) + 1)::int AS day_of_week, (isodow(date) > 5)::int AS is_weekend,
    weekofyear(date)::int AS week_of_year, month(date)::int AS month, monthname(date) AS month_name,
    quarter(date)::int AS quarter, year(date)::int AS year, dayofyear(date)::int AS day_of_year,
    (day(date) + 6) // 7 AS week_of_month, date_trunc('month', date)::date AS first_day_of_month,
    last_day(date) AS last_day_of_month
FROM days WHERE date NOT BETWEEN DATE '2020-01-01' AND DATE '2030-01-01'
