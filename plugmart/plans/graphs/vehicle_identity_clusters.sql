-- Each vehicle number with the least number that it can reach through shared record identifiers.
WITH RECURSIVE pairs AS (
    SELECT dol_vehicle_id, sid FROM ev_registration_prior WHERE dol_vehicle_id IS NOT NULL
    UNION SELECT dol_vehicle_id, sid FROM ev_registration WHERE dol_vehicle_id IS NOT NULL
    UNION SELECT dol_vehicle_id, sid FROM registration_changes WHERE dol_vehicle_id IS NOT NULL
), edges AS (
    SELECT DISTINCT a.dol_vehicle_id AS a, b.dol_vehicle_id AS b FROM pairs a JOIN pairs b USING (sid)
), reached AS (
    SELECT a, a AS b FROM edges
    UNION
    SELECT reached.a, edges.b FROM reached JOIN edges ON edges.a = reached.b
), labels AS (
    SELECT a AS dol_vehicle_id, min(b) AS label FROM reached GROUP BY a
), sizes AS (
    SELECT label, count(DISTINCT dol_vehicle_id) AS numbers, count(DISTINCT sid) AS records
    FROM pairs JOIN labels USING (dol_vehicle_id) GROUP BY label
)
SELECT dol_vehicle_id, label AS identity_id, numbers, records FROM labels JOIN sizes USING (label)
