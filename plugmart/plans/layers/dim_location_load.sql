-- The distinct locations.
SELECT DISTINCT county, city, state, postal_code, counties,
    try_cast(regexp_extract(congressional_districts, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS int)
        AS congressional_districts,
    legislative_district, vehicle_location
FROM ev_registration
