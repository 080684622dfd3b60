-- The locations within 5 km of each, by the haversine formula. 5 km are under 0.05 degrees of latitude.
WITH parsed AS (
    SELECT vehicle_location, count(*) AS registrations,
        regexp_extract(vehicle_location, '^POINT \((-?\d+(?:\.\d+)?) (-?\d+(?:\.\d+)?)\)$', ['lon', 'lat']) AS point
    FROM ev_registration GROUP BY vehicle_location
), points AS (
    SELECT vehicle_location, registrations, try_cast(point.lon AS double) AS lon, try_cast(point.lat AS double) AS lat
    FROM parsed WHERE abs(lon) <= 180 AND abs(lat) <= 90
)
SELECT a.vehicle_location, a.registrations, count(*) AS nearby_locations,
    sum(b.registrations)::bigint AS nearby_registrations
FROM points a JOIN points b ON b.lat BETWEEN a.lat - 0.05 AND a.lat + 0.05
WHERE 2 * 6371 * asin(sqrt(least(1,
    sin(radians(b.lat - a.lat) / 2) ** 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
))) <= 5
GROUP BY ALL
