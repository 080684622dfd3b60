-- The registrations typed.
SELECT vin, county, city, state, postal_code, model_year, make, model, electric_vehicle_type,
    clean_alternative_fuel_vehicle_eligibility,
    try_cast(regexp_extract(electric_range, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS int)
        AS electric_range,
    try_cast(regexp_extract(base_msrp, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS int)
        AS base_msrp,
    legislative_district, dol_vehicle_id, vehicle_location,
    string_split_regex(electric_utility, '\|\|?')[1] AS electric_utility_0,
    string_split_regex(electric_utility, '\|\|?')[2] AS electric_utility_1,
    census_tract_2020, counties,
    try_cast(regexp_extract(congressional_districts, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS int)
        AS congressional_districts,
    try_cast(regexp_extract(legislative_district_boundary, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS int)
        AS legislative_district_boundary
FROM ev_registration
