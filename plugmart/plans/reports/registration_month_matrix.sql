-- Registrations per model and year, with a column per month.
WITH dated AS (
    SELECT *, DATE '1970-01-01' + (try_cast(regexp_extract(created_at, '^\d{1,10}$') AS bigint) // 86400)::int AS date
    FROM ev_registration
)
SELECT make, model, year(date)::int AS year,
    count(*) FILTER (month(date) = 1) AS month_01, count(*) FILTER (month(date) = 2) AS month_02,
    count(*) FILTER (month(date) = 3) AS month_03, count(*) FILTER (month(date) = 4) AS month_04,
    count(*) FILTER (month(date) = 5) AS month_05, count(*) FILTER (month(date) = 6) AS month_06,
    count(*) FILTER (month(date) = 7) AS month_07, count(*) FILTER (month(date) = 8) AS month_08,
    count(*) FILTER (month(date) = 9) AS month_09, count(*) FILTER (month(date) = 10) AS month_10,
    count(*) FILTER (month(date) = 11) AS month_11, count(*) FILTER (month(date) = 12) AS month_12
FROM dated WHERE date IS NOT NULL GROUP BY ALL
