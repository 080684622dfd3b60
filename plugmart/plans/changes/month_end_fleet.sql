-- The whole fleet at each month's end, counted by county.
WITH vehicles AS (
    SELECT * FROM ev_registration WHERE dol_vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY updated_at DESC, sid DESC) = 1
), events AS (
    SELECT *, 'start' AS op FROM vehicles
    UNION ALL BY NAME
    SELECT DISTINCT * FROM registration_changes WHERE dol_vehicle_id IS NOT NULL
), months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(changed_at)), max(changed_at), INTERVAL 1 MONTH)))
        AS month_end
    FROM registration_changes
), fleets AS (
    SELECT month_end, state, county, make FROM months JOIN events ON changed_at IS NULL OR changed_at::date <= month_end
    QUALIFY op <> 'delete' AND row_number() OVER (
        PARTITION BY month_end, dol_vehicle_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
    ) = 1
)
SELECT month_end, state, county, count(*) AS vehicles, count(DISTINCT make) AS makes FROM fleets GROUP BY ALL
