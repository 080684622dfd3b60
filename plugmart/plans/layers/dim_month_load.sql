-- The months of the calendar, widened to cover the registration dates.
WITH dates AS (
    SELECT DATE '1970-01-01' + (try_cast(regexp_extract(created_at, '^\d{1,10}$') AS bigint) // 86400)::int AS created
    FROM ev_registration
), days AS (
    SELECT unnest(generate_series(
        least(min(created), DATE '2020-01-01'), greatest(max(created), DATE '2030-01-01'), INTERVAL 1 DAY
    ))::date AS date FROM dates
)
SELECT date, strftime(date, '%Y%m%d')::int AS date_key, month(date)::int AS month, monthname(date) AS month_name,
    quarter(date)::int AS quarter, year(date)::int AS year
FROM (SELECT DISTINCT date_trunc('month', date)::date AS date FROM days)
