-- The milestones of each vehicle that was ever on the road.
WITH vehicles AS (
    SELECT * FROM ev_registration WHERE dol_vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY updated_at DESC, sid DESC) = 1
), events AS (
    SELECT *, 'start' AS op FROM vehicles
    UNION ALL BY NAME
    SELECT DISTINCT * FROM registration_changes WHERE dol_vehicle_id IS NOT NULL
), steps AS (
    SELECT dol_vehicle_id, changed_at, row_number() OVER in_order AS step,
        op <> 'delete' AS present, lag(op, 1, 'delete') OVER in_order <> 'delete' AS was_present,
        lag([county, city, state, postal_code]) OVER in_order IS DISTINCT FROM [county, city, state, postal_code]
            AND present AND was_present AS moved
    FROM events
    WINDOW in_order AS (PARTITION BY dol_vehicle_id ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT dol_vehicle_id, first(changed_at ORDER BY step) FILTER (present) AS entered_at,
    count(*) FILTER (moved) AS moves, max(changed_at) FILTER (moved) AS last_moved_at,
    count(*) FILTER (present AND NOT was_present) - 1 AS "returns",
    CASE WHEN NOT last(present ORDER BY step)
        THEN max(changed_at) FILTER (was_present AND NOT present) END AS retired_at
FROM steps GROUP BY dol_vehicle_id HAVING bool_or(present)
