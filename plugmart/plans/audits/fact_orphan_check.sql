-- Each load's facts whose combination the full export lacks.
WITH changes AS (
    SELECT DISTINCT * FROM registration_changes
), combined AS (
    SELECT load_date, [county, city, state, postal_code] AS address, [make, model] AS make_model,
        [vin, dol_vehicle_id] AS vehicle
    FROM (SELECT * FROM changes WHERE op <> 'delete' UNION ALL BY NAME SELECT * FROM ev_registration)
), members AS (
    SELECT *, bool_or(load_date IS NULL) OVER (PARTITION BY dimension, member) AS known
    FROM combined UNPIVOT (member FOR dimension IN (address, make_model, vehicle))
)
SELECT load_date, dimension, count(*) AS facts, count(*) FILTER (NOT known) AS orphans,
    count(DISTINCT member) FILTER (NOT known) AS missing_members
FROM members WHERE load_date IS NOT NULL GROUP BY ALL
