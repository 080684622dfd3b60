-- The entries of each record's rejected object.
WITH parsed AS (
    SELECT DISTINCT sid, json_extract(CASE WHEN json_valid(meta) THEN meta END, '$.rejected') AS rejected
    FROM ev_registration
)
SELECT sid, entry.key AS field_name, last(entry.value ->> '$' ORDER BY entry.id) AS rejected_value
FROM parsed, json_each(rejected) AS entry WHERE json_type(rejected) = 'OBJECT' GROUP BY ALL
