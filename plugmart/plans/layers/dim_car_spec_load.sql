-- The distinct car specifications with their hash keys.
WITH cars AS (
    SELECT DISTINCT make, model, model_year, electric_vehicle_type, clean_alternative_fuel_vehicle_eligibility,
        try_cast(regexp_extract(electric_range, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS int)
            AS electric_range,
        try_cast(regexp_extract(base_msrp, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS int)
            AS base_msrp
    FROM ev_registration
)
SELECT md5(array_to_string([coalesce(strlen(v) || ':' || v, '-') FOR v IN [
        make, model, model_year, electric_vehicle_type, clean_alternative_fuel_vehicle_eligibility,
        electric_range::varchar, base_msrp::varchar
    ]], '')) AS car_key, *
FROM cars
