-- Each state's registrations per day, without gaps.
WITH dated AS (
    SELECT *, DATE '1970-01-01' + (try_cast(regexp_extract(created_at, '^\d{1,10}$') AS bigint) // 86400)::int AS date
    FROM ev_registration WHERE date BETWEEN DATE '2020-01-01' AND DATE '2030-01-01'
), days AS (
    SELECT state, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::date AS date FROM dated GROUP BY state
)
SELECT d.state, d.date, (isodow(d.date) > 5)::int AS is_weekend, count(sid) AS registrations,
    sum(count(sid)) OVER (PARTITION BY d.state ORDER BY d.date ROWS 6 PRECEDING)::bigint AS trailing_7,
    sum(count(sid)) OVER (PARTITION BY d.state ORDER BY d.date)::bigint AS running_total
FROM days d LEFT JOIN dated r ON r.date = d.date AND r.state IS NOT DISTINCT FROM d.state GROUP BY d.state, d.date
