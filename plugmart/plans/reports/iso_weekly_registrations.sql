-- Registrations per ISO year, ISO week and vehicle type.
WITH dated AS (
    SELECT *, DATE '1970-01-01' + (try_cast(regexp_extract(created_at, '^\d{1,10}$') AS bigint) // 86400)::int AS date,
        isoyear(date)::int AS year, weekofyear(date)::int AS week_of_year, date_trunc('week', date)::date AS week_date
    FROM ev_registration WHERE date IS NOT NULL
)
SELECT year, week_of_year, electric_vehicle_type, week_date, count(*) AS registrations,
    count(*) FILTER (isodow(date) > 5) AS weekend_registrations,
    count(*) / sum(count(*)) OVER (PARTITION BY year, week_of_year) AS share
FROM dated GROUP BY year, week_of_year, electric_vehicle_type, week_date
