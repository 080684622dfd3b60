-- Each district's vehicles in both exports, by where they are in the other.
WITH earlier AS (
    SELECT * FROM ev_registration_prior WHERE dol_vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY updated_at DESC, sid DESC) = 1
), later AS (
    SELECT * FROM ev_registration WHERE dol_vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY updated_at DESC, sid DESC) = 1
), sightings AS (
    SELECT state, legislative_district, is_current, count(*) OVER (PARTITION BY dol_vehicle_id) = 2 AS in_both,
        count(*) OVER (PARTITION BY dol_vehicle_id, state, legislative_district) = 2 AS stayed
    FROM (SELECT *, false AS is_current FROM earlier UNION ALL SELECT *, true FROM later)
)
SELECT state, legislative_district, count(*) FILTER (NOT is_current) AS prior_vehicles,
    count(*) FILTER (is_current) AS current_vehicles, count(*) FILTER (is_current AND NOT in_both) AS added,
    count(*) FILTER (is_current AND in_both AND NOT stayed) AS moved_in,
    count(*) FILTER (NOT is_current AND NOT in_both) AS removed,
    count(*) FILTER (NOT is_current AND in_both AND NOT stayed) AS moved_out
FROM sightings GROUP BY ALL
