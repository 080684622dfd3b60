-- Each present vehicle's last event, with its keys and the attributes behind them.
WITH vehicles AS (
    SELECT * FROM ev_registration WHERE dol_vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY updated_at DESC, sid DESC) = 1
), events AS (
    SELECT *, 'start' AS op FROM vehicles
    UNION ALL BY NAME
    SELECT DISTINCT * FROM registration_changes WHERE dol_vehicle_id IS NOT NULL
), present AS (
    SELECT * EXCLUDE (op, change_id, load_date, changed_at), change_id AS last_change_id FROM events
    QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
        AND op <> 'delete'
), typed AS (
    SELECT DATE '1970-01-01' + (try_cast(regexp_extract(created_at, '^\d{1,10}$') AS bigint) // 86400)::int AS created,
        vin, dol_vehicle_id, county, city, state, postal_code, counties,
        try_cast(regexp_extract(congressional_districts, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS int)
            AS congressional_districts,
        legislative_district, vehicle_location, make, model, model_year, electric_vehicle_type,
        clean_alternative_fuel_vehicle_eligibility,
        try_cast(regexp_extract(electric_range, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS int)
            AS electric_range,
        try_cast(regexp_extract(base_msrp, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS int)
            AS base_msrp,
        last_change_id
    FROM present
)
SELECT vin, dol_vehicle_id,
    CASE WHEN created BETWEEN DATE '2020-01-01' AND DATE '2030-01-01'
        THEN strftime(created, '%Y%m%d')::int END AS date_key,
    md5(array_to_string([coalesce(strlen(v) || ':' || v, '-') FOR v IN [
        county, city, state, postal_code, counties, congressional_districts::varchar, legislative_district,
        vehicle_location
    ]], '')) AS location_key,
    md5(array_to_string([coalesce(strlen(v) || ':' || v, '-') FOR v IN [
        make, model, model_year, electric_vehicle_type, clean_alternative_fuel_vehicle_eligibility,
        electric_range::varchar, base_msrp::varchar
    ]], '')) AS car_key,
    * EXCLUDE (created, vin, dol_vehicle_id)
FROM typed
