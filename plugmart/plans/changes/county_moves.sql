-- Consecutive events of a vehicle in different counties, counted by route.
WITH vehicles AS (
    SELECT * FROM ev_registration WHERE dol_vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY updated_at DESC, sid DESC) = 1
), events AS (
    SELECT *, 'start' AS op FROM vehicles
    UNION ALL BY NAME
    SELECT DISTINCT * FROM registration_changes WHERE dol_vehicle_id IS NOT NULL
), steps AS (
    SELECT dol_vehicle_id, lag(state) OVER in_order AS from_state, lag(county) OVER in_order AS from_county,
        state AS to_state, county AS to_county
    FROM events
    WINDOW in_order AS (PARTITION BY dol_vehicle_id ORDER BY changed_at NULLS FIRST, change_id)
    QUALIFY op <> 'delete' AND lag(op) OVER in_order <> 'delete'
), routes AS (
    SELECT from_state, from_county, to_state, to_county, count(*) AS moves, count(DISTINCT dol_vehicle_id) AS vehicles
    FROM steps WHERE COLUMNS(*) IS NOT NULL AND (from_state <> to_state OR from_county <> to_county) GROUP BY ALL
)
SELECT r.*, r.moves - coalesce(back.moves, 0) AS net_moves
FROM routes r LEFT JOIN routes back ON back.from_state = r.to_state AND back.from_county = r.to_county
    AND back.to_state = r.from_state AND back.to_county = r.from_county
