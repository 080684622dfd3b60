-- Each vehicle's last event before 2025 that was loaded by February 2025, unless that is a delete.
WITH vehicles AS (
    SELECT * FROM ev_registration WHERE dol_vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY updated_at DESC, sid DESC) = 1
), events AS (
    SELECT *, 'start' AS op FROM vehicles
    UNION ALL BY NAME
    SELECT DISTINCT * FROM registration_changes WHERE dol_vehicle_id IS NOT NULL
)
SELECT dol_vehicle_id, sid, vin, make, model, county, city, state, postal_code, electric_range,
    change_id AS last_change_id
FROM events WHERE change_id IS NULL OR changed_at < TIMESTAMP '2025-01-01' AND load_date <= DATE '2025-02-01'
QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    AND op <> 'delete'
