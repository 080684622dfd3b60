-- Registrations per quarter-degree cell and in the nine cells around it.
WITH parsed AS (
    SELECT vehicle_location, count(*) AS registrations,
        regexp_extract(vehicle_location, '^POINT \((-?\d+(?:\.\d+)?) (-?\d+(?:\.\d+)?)\)$', ['lon', 'lat']) AS point
    FROM ev_registration GROUP BY vehicle_location
), points AS (
    SELECT vehicle_location, registrations, try_cast(point.lon AS double) AS lon, try_cast(point.lat AS double) AS lat
    FROM parsed WHERE abs(lon) <= 180 AND abs(lat) <= 90
), cells AS (
    SELECT floor(4 * lon)::int AS cell_x, floor(4 * lat)::int AS cell_y, sum(registrations)::bigint AS registrations
    FROM points GROUP BY ALL
)
SELECT *,
    (SELECT sum(n.registrations) FROM cells n WHERE abs(n.cell_x - c.cell_x) <= 1 AND abs(n.cell_y - c.cell_y) <= 1)
        ::bigint AS neighbourhood,
    registrations / sum(registrations) OVER () AS share
FROM cells c
