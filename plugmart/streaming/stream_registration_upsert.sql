-- The newest change of each vehicle.
SELECT dol_vehicle_id, change_id, changed_at, op = 'delete' AS deleted, vin, make, model,
    county, city, state, postal_code
FROM registration_changes WHERE dol_vehicle_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY changed_at DESC, change_id DESC) = 1
