-- The periods that each vehicle spent at an address.
WITH vehicles AS (
    SELECT * FROM ev_registration WHERE dol_vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY updated_at DESC, sid DESC) = 1
), events AS (
    SELECT *, 'start' AS op FROM vehicles
    UNION ALL BY NAME
    SELECT DISTINCT * FROM registration_changes WHERE dol_vehicle_id IS NOT NULL
), boundaries AS (
    SELECT * FROM events
    WINDOW in_order AS (PARTITION BY dol_vehicle_id ORDER BY changed_at NULLS FIRST, change_id)
    QUALIFY op = 'delete' OR lag(op, 1, 'delete') OVER in_order = 'delete'
        OR lag([county, city, state, postal_code]) OVER in_order IS DISTINCT FROM [county, city, state, postal_code]
)
SELECT dol_vehicle_id, count(*) FILTER (op <> 'delete') OVER in_order::int AS version, county, city, state, postal_code,
    changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM boundaries
WINDOW in_order AS (PARTITION BY dol_vehicle_id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY op <> 'delete'
