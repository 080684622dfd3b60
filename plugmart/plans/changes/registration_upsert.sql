-- Each vehicle's last event, unless that is a delete.
WITH vehicles AS (
    SELECT * FROM ev_registration WHERE dol_vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY updated_at DESC, sid DESC) = 1
), events AS (
    SELECT *, 'start' AS op FROM vehicles
    UNION ALL BY NAME
    SELECT DISTINCT * FROM registration_changes WHERE dol_vehicle_id IS NOT NULL
)
SELECT * EXCLUDE (op, change_id, load_date, changed_at), change_id AS last_change_id FROM events
QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    AND op <> 'delete'
