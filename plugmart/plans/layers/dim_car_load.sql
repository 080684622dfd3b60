-- The distinct descriptions of vehicles.
SELECT DISTINCT make, model, model_year, electric_vehicle_type, clean_alternative_fuel_vehicle_eligibility,
    try_cast(regexp_extract(electric_range, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS int)
        AS electric_range,
    try_cast(regexp_extract(base_msrp, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS int)
        AS base_msrp,
    vin, dol_vehicle_id
FROM ev_registration
