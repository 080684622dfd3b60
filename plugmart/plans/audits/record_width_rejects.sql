-- The records that do not have 28 values.
WITH documents AS (
    SELECT export_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS body FROM registration_exports
), readable AS (
    SELECT * FROM documents
    WHERE json_type(body, '$.data') = 'ARRAY' AND list_has_all(['ARRAY'], json_type(body, '$.data[*]'))
), records AS (
    SELECT export_id, fetched_at, (place - 1)::int AS record_index, json_extract_string(record, '$[*]') AS v
    FROM readable, unnest(json_extract(body, '$.data[*]')) WITH ORDINALITY AS listed(record, place)
)
SELECT export_id, record_index, len(v)::int AS width, v[1] AS sid FROM records WHERE len(v) <> 28
