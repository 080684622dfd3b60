-- Registrations per calendar year, ISO week and vehicle type.
WITH dated AS (
    SELECT *, DATE '1970-01-01' + (try_cast(regexp_extract(created_at, '^\d{1,10}$') AS bigint) // 86400)::int AS date
    FROM ev_registration WHERE date BETWEEN DATE '2020-01-01' AND DATE '2030-01-01'
), days AS (
    SELECT day::date AS date, year(day)::int AS year, weekofyear(day)::int AS week_of_year,
        min(day::date) OVER (PARTITION BY year(day), weekofyear(day)) AS week_date
    FROM generate_series(DATE '2020-01-01', DATE '2030-01-01', INTERVAL 1 DAY) AS calendar(day)
)
SELECT year, week_of_year, electric_vehicle_type, week_date, count(*) AS registrations,
    count(*) FILTER (isodow(date) > 5) AS weekend_registrations,
    count(*) / sum(count(*)) OVER (PARTITION BY year, week_of_year) AS share
FROM dated JOIN days USING (date) GROUP BY year, week_of_year, electric_vehicle_type, week_date
