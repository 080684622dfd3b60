-- The groups of rows with equal business fields.
SELECT min(sid) AS first_sid, dol_vehicle_id, count(*) AS copies, count(DISTINCT sid) AS records
FROM ev_registration
GROUP BY vin, county, city, state, postal_code, model_year, make, model, electric_vehicle_type,
    clean_alternative_fuel_vehicle_eligibility, electric_range, base_msrp, legislative_district, dol_vehicle_id,
    vehicle_location, electric_utility, census_tract_2020, counties, congressional_districts,
    legislative_district_boundary
HAVING count(*) > 1
