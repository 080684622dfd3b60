-- The vehicle numbers on several records.
SELECT dol_vehicle_id, count(DISTINCT sid) AS records, count(DISTINCT (county, city, state, postal_code)) AS addresses,
    count(DISTINCT (vin, make, model, model_year)) AS cars, first(sid ORDER BY updated_at DESC, sid DESC) AS latest_sid
FROM ev_registration GROUP BY dol_vehicle_id HAVING records > 1
