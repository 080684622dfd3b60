-- Each document's records by what became of them.
WITH documents AS (
    SELECT export_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS body FROM registration_exports
), readable AS (
    SELECT * FROM documents
    WHERE json_type(body, '$.data') = 'ARRAY' AND list_has_all(['ARRAY'], json_type(body, '$.data[*]'))
), records AS (
    SELECT export_id, fetched_at, (place - 1)::int AS record_index, json_extract_string(record, '$[*]') AS v
    FROM readable, unnest(json_extract(body, '$.data[*]')) WITH ORDINALITY AS listed(record, place)
), loaded AS (
    SELECT export_id, fetched_at, v[1] AS sid FROM records WHERE len(v) = 28
)
SELECT export_id, export_id IN (SELECT export_id FROM readable) AS readable,
    (SELECT count(*) FROM records r WHERE r.export_id = d.export_id) AS records,
    (SELECT count(*) FROM loaded r WHERE r.export_id = d.export_id) AS loaded,
    (SELECT count(*) FROM records r WHERE r.export_id = d.export_id AND len(v) <> 28) AS rejected,
    (SELECT count(*) FROM loaded r WHERE r.export_id = d.export_id AND EXISTS (
        SELECT 1 FROM loaded e WHERE e.sid = r.sid AND (e.fetched_at, e.export_id) < (r.fetched_at, r.export_id)
    )) AS seen_before
FROM documents d
