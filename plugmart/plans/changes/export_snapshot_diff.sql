-- The vehicles that differ between the two exports.
WITH earlier AS (
    SELECT * FROM ev_registration_prior WHERE dol_vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY updated_at DESC, sid DESC) = 1
), later AS (
    SELECT * FROM ev_registration WHERE dol_vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY updated_at DESC, sid DESC) = 1
)
SELECT dol_vehicle_id,
    CASE WHEN a.sid IS NULL THEN 'added' WHEN b.sid IS NULL THEN 'removed' ELSE 'changed' END AS status,
    CASE WHEN status = 'changed' THEN concat_ws(',',
        if(a.vin IS DISTINCT FROM b.vin, 'vin', NULL),
        if(a.county IS DISTINCT FROM b.county, 'county', NULL),
        if(a.city IS DISTINCT FROM b.city, 'city', NULL),
        if(a.state IS DISTINCT FROM b.state, 'state', NULL),
        if(a.postal_code IS DISTINCT FROM b.postal_code, 'postal_code', NULL),
        if(a.model_year IS DISTINCT FROM b.model_year, 'model_year', NULL),
        if(a.make IS DISTINCT FROM b.make, 'make', NULL),
        if(a.model IS DISTINCT FROM b.model, 'model', NULL),
        if(a.electric_vehicle_type IS DISTINCT FROM b.electric_vehicle_type, 'electric_vehicle_type', NULL),
        if(a.clean_alternative_fuel_vehicle_eligibility IS DISTINCT FROM b.clean_alternative_fuel_vehicle_eligibility,
            'clean_alternative_fuel_vehicle_eligibility', NULL),
        if(a.electric_range IS DISTINCT FROM b.electric_range, 'electric_range', NULL),
        if(a.base_msrp IS DISTINCT FROM b.base_msrp, 'base_msrp', NULL),
        if(a.legislative_district IS DISTINCT FROM b.legislative_district, 'legislative_district', NULL),
        if(a.dol_vehicle_id IS DISTINCT FROM b.dol_vehicle_id, 'dol_vehicle_id', NULL),
        if(a.vehicle_location IS DISTINCT FROM b.vehicle_location, 'vehicle_location', NULL),
        if(a.electric_utility IS DISTINCT FROM b.electric_utility, 'electric_utility', NULL),
        if(a.census_tract_2020 IS DISTINCT FROM b.census_tract_2020, 'census_tract_2020', NULL),
        if(a.counties IS DISTINCT FROM b.counties, 'counties', NULL),
        if(a.congressional_districts IS DISTINCT FROM b.congressional_districts, 'congressional_districts', NULL),
        if(a.legislative_district_boundary IS DISTINCT FROM b.legislative_district_boundary,
            'legislative_district_boundary', NULL)
    ) END AS changed_fields,
    a.sid AS prior_sid, b.sid AS current_sid
FROM earlier a FULL JOIN later b USING (dol_vehicle_id) WHERE changed_fields IS DISTINCT FROM ''
