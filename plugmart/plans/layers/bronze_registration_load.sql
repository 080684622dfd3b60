-- The 28-value records of the readable documents.
WITH documents AS (
    SELECT export_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS body FROM registration_exports
), readable AS (
    SELECT * FROM documents
    WHERE json_type(body, '$.data') = 'ARRAY' AND list_has_all(['ARRAY'], json_type(body, '$.data[*]'))
), records AS (
    SELECT export_id, fetched_at, (place - 1)::int AS record_index, json_extract_string(record, '$[*]') AS v
    FROM readable, unnest(json_extract(body, '$.data[*]')) WITH ORDINALITY AS listed(record, place)
)
SELECT v[1] AS "sid", v[2] AS "id", v[3] AS "position", v[4] AS "created_at", v[5] AS "created_meta",
    v[6] AS "updated_at", v[7] AS "updated_meta", v[8] AS "meta", v[9] AS "vin", v[10] AS "county", v[11] AS "city",
    v[12] AS "state", v[13] AS "postal_code", v[14] AS "model_year", v[15] AS "make", v[16] AS "model",
    v[17] AS "electric_vehicle_type", v[18] AS "clean_alternative_fuel_vehicle_eligibility",
    v[19] AS "electric_range", v[20] AS "base_msrp", v[21] AS "legislative_district", v[22] AS "dol_vehicle_id",
    v[23] AS "vehicle_location", v[24] AS "electric_utility", v[25] AS "census_tract_2020", v[26] AS "counties",
    v[27] AS "congressional_districts", v[28] AS "legislative_district_boundary"
FROM records WHERE len(v) = 28
