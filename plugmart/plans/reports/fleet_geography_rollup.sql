-- Counts per city, county and state, and in total.
SELECT CASE grouping(state, county, city) WHEN 0 THEN 'city' WHEN 1 THEN 'county' WHEN 3 THEN 'state' ELSE 'total' END
        AS level,
    state, county, city, count(*) AS registrations, count(DISTINCT dol_vehicle_id) AS vehicles,
    count(DISTINCT (make, model)) FILTER (make IS NOT NULL AND model IS NOT NULL) AS models
FROM ev_registration GROUP BY ROLLUP (state, county, city)
