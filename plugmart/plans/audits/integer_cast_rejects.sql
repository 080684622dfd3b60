-- The texts that typing loses or shortens.
WITH typed AS (
    SELECT sid, column_name, raw_text,
        try_cast(regexp_extract(raw_text, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS int) AS typed_value
    FROM ev_registration UNPIVOT (
        raw_text FOR column_name IN (electric_range, base_msrp, congressional_districts, legislative_district_boundary)
    )
)
SELECT column_name, raw_text, CASE WHEN typed_value IS NULL THEN 'rejected' ELSE 'truncated' END AS outcome,
    typed_value, count(*) AS row_count, min(sid) AS first_sid
FROM typed WHERE typed_value IS NULL OR regexp_matches(split_part(raw_text, '.', 2), '[1-9]') GROUP BY ALL
