-- Registrations and vehicles per month of the calendar, county and make, straight from the documents.
WITH documents AS (
    SELECT export_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS body FROM registration_exports
), readable AS (
    SELECT * FROM documents
    WHERE json_type(body, '$.data') = 'ARRAY' AND list_has_all(['ARRAY'], json_type(body, '$.data[*]'))
), records AS (
    SELECT export_id, fetched_at, (place - 1)::int AS record_index, json_extract_string(record, '$[*]') AS v
    FROM readable, unnest(json_extract(body, '$.data[*]')) WITH ORDINALITY AS listed(record, place)
), dated AS (
    SELECT v, DATE '1970-01-01' + (try_cast(regexp_extract(v[4], '^\d{1,10}$') AS bigint) // 86400)::int AS created,
        CASE WHEN created BETWEEN DATE '2020-01-01' AND DATE '2030-01-01' THEN created END AS day
    FROM records WHERE len(v) = 28
)
SELECT strftime(day, '%Y%m01')::int AS month_key, year(day)::int AS year, quarter(day)::int AS quarter,
    monthname(day) AS month_name, v[12] AS state, v[10] AS county, v[15] AS make,
    count(*) AS registrations, count(DISTINCT v[22]) AS vehicles
FROM dated GROUP BY ALL
