-- The records as wide as their document's layout, bound by name.
WITH documents AS (
    SELECT export_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS body FROM registration_exports
), readable AS (
    SELECT * FROM documents
    WHERE json_type(body, '$.data') = 'ARRAY' AND list_has_all(['ARRAY'], json_type(body, '$.data[*]'))
), records AS (
    SELECT export_id, fetched_at, (place - 1)::int AS record_index, json_extract_string(record, '$[*]') AS v
    FROM readable, unnest(json_extract(body, '$.data[*]')) WITH ORDINALITY AS listed(record, place)
), listed AS (
    SELECT export_id, [element ->> 'fieldName' FOR element IN json_extract(body, '$.meta.view.columns[*]')] AS names
    FROM readable
), layouts AS (
    SELECT export_id, CASE WHEN len(names) > 0 THEN names ELSE [
        'sid', 'id', 'position', 'created_at', 'created_meta', 'updated_at', 'updated_meta', 'meta', 'vin',
        'county', 'city', 'state', 'postal_code', 'model_year', 'make', 'model', 'electric_vehicle_type',
        'clean_alternative_fuel_vehicle_eligibility', 'electric_range', 'base_msrp', 'legislative_district',
        'dol_vehicle_id', 'vehicle_location', 'electric_utility', 'census_tract_2020', 'counties',
        'congressional_districts', 'legislative_district_boundary'
    ] END AS layout FROM listed
)
SELECT export_id, record_index,
    v[list_position(layout, 'sid')] AS "sid",
    v[list_position(layout, 'id')] AS "id",
    v[list_position(layout, 'position')] AS "position",
    v[list_position(layout, 'created_at')] AS "created_at",
    v[list_position(layout, 'created_meta')] AS "created_meta",
    v[list_position(layout, 'updated_at')] AS "updated_at",
    v[list_position(layout, 'updated_meta')] AS "updated_meta",
    v[list_position(layout, 'meta')] AS "meta",
    v[list_position(layout, 'vin')] AS "vin",
    v[list_position(layout, 'county')] AS "county",
    v[list_position(layout, 'city')] AS "city",
    v[list_position(layout, 'state')] AS "state",
    v[list_position(layout, 'postal_code')] AS "postal_code",
    v[list_position(layout, 'model_year')] AS "model_year",
    v[list_position(layout, 'make')] AS "make",
    v[list_position(layout, 'model')] AS "model",
    v[list_position(layout, 'electric_vehicle_type')] AS "electric_vehicle_type",
    v[list_position(layout, 'clean_alternative_fuel_vehicle_eligibility')]
        AS "clean_alternative_fuel_vehicle_eligibility",
    v[list_position(layout, 'electric_range')] AS "electric_range",
    v[list_position(layout, 'base_msrp')] AS "base_msrp",
    v[list_position(layout, 'legislative_district')] AS "legislative_district",
    v[list_position(layout, 'dol_vehicle_id')] AS "dol_vehicle_id",
    v[list_position(layout, 'vehicle_location')] AS "vehicle_location",
    v[list_position(layout, 'electric_utility')] AS "electric_utility",
    v[list_position(layout, 'census_tract_2020')] AS "census_tract_2020",
    v[list_position(layout, 'counties')] AS "counties",
    v[list_position(layout, 'congressional_districts')] AS "congressional_districts",
    v[list_position(layout, 'legislative_district_boundary')] AS "legislative_district_boundary"
FROM records JOIN layouts USING (export_id) WHERE len(v) = len(layout)
