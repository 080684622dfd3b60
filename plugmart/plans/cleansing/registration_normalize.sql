-- Each record with cleaned text, a numeric model year and coordinates.
WITH parsed AS (
    SELECT vehicle_location, count(*) AS registrations,
        regexp_extract(vehicle_location, '^POINT \((-?\d+(?:\.\d+)?) (-?\d+(?:\.\d+)?)\)$', ['lon', 'lat']) AS point
    FROM ev_registration GROUP BY vehicle_location
), points AS (
    SELECT vehicle_location, registrations, try_cast(point.lon AS double) AS lon, try_cast(point.lat AS double) AS lat
    FROM parsed WHERE abs(lon) <= 180 AND abs(lat) <= 90
)
SELECT DISTINCT sid, dol_vehicle_id,
    nullif(upper(trim(regexp_replace(vin, '[[:space:]]+', ' ', 'g'), ' ')), '') AS vin,
    nullif(upper(trim(regexp_replace(county, '[[:space:]]+', ' ', 'g'), ' ')), '') AS county,
    nullif(upper(trim(regexp_replace(city, '[[:space:]]+', ' ', 'g'), ' ')), '') AS city,
    nullif(upper(trim(regexp_replace(state, '[[:space:]]+', ' ', 'g'), ' ')), '') AS state,
    nullif(upper(trim(regexp_replace(postal_code, '[[:space:]]+', ' ', 'g'), ' ')), '') AS postal_code,
    nullif(upper(trim(regexp_replace(make, '[[:space:]]+', ' ', 'g'), ' ')), '') AS make,
    nullif(upper(trim(regexp_replace(model, '[[:space:]]+', ' ', 'g'), ' ')), '') AS model,
    try_cast(regexp_extract(model_year, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS int) AS model_year,
    lon AS longitude, lat AS latitude
FROM ev_registration LEFT JOIN points USING (vehicle_location)
