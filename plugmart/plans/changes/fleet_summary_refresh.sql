-- The whole fleet before and after each load, compared by make.
WITH vehicles AS (
    SELECT * FROM ev_registration WHERE dol_vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY updated_at DESC, sid DESC) = 1
), events AS (
    SELECT *, 'start' AS op FROM vehicles
    UNION ALL BY NAME
    SELECT DISTINCT * FROM registration_changes WHERE dol_vehicle_id IS NOT NULL
), cuts AS (
    SELECT DISTINCT load_date AS cut, unnest([false, true]) AS afterwards FROM registration_changes
), fleets AS (
    SELECT cut, afterwards, dol_vehicle_id, make
    FROM cuts JOIN events ON load_date IS NULL OR load_date < cut OR afterwards AND load_date = cut
    QUALIFY op <> 'delete' AND row_number() OVER (
        PARTITION BY cut, afterwards, dol_vehicle_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
    ) = 1
), compared AS (
    SELECT cut, make, bool_or(NOT afterwards) AS was, bool_or(afterwards) AS stays
    FROM fleets GROUP BY cut, make, dol_vehicle_id
)
SELECT cut AS load_date, make, count(*) FILTER (stays) AS vehicles, count(*) FILTER (NOT was) AS gained,
    count(*) FILTER (NOT stays) AS lost
FROM compared GROUP BY ALL
