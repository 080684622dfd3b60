-- The fields whose place in a document differs from the declared one.
WITH documents AS (
    SELECT export_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS body FROM registration_exports
), layouts AS (
    SELECT export_id, [
        'sid', 'id', 'position', 'created_at', 'created_meta', 'updated_at', 'updated_meta', 'meta', 'vin',
        'county', 'city', 'state', 'postal_code', 'model_year', 'make', 'model', 'electric_vehicle_type',
        'clean_alternative_fuel_vehicle_eligibility', 'electric_range', 'base_msrp', 'legislative_district',
        'dol_vehicle_id', 'vehicle_location', 'electric_utility', 'census_tract_2020', 'counties',
        'congressional_districts', 'legislative_district_boundary'
    ] AS declared,
        [element ->> 'fieldName' FOR element IN json_extract(body, '$.meta.view.columns[*]')] AS layout
    FROM documents WHERE json_type(body, '$.meta.view.columns') = 'ARRAY'
), places AS (
    SELECT DISTINCT export_id, field_name, list_position(declared, field_name) - 1 AS expected_index,
        list_position(layout, field_name) - 1 AS actual_index
    FROM layouts, unnest(declared || layout) AS names(field_name) WHERE field_name IS NOT NULL
)
SELECT export_id, field_name,
    CASE WHEN actual_index IS NULL THEN 'missing' WHEN expected_index IS NULL THEN 'unexpected' ELSE 'moved' END
        AS drift,
    expected_index, actual_index
FROM places WHERE expected_index IS DISTINCT FROM actual_index
