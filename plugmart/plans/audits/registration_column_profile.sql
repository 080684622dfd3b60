-- Nulls, distinct values, lengths and the top value of each raw column.
WITH cells AS (
    SELECT * FROM ev_registration UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), tops AS (
    SELECT column_name, value AS top_value, count(*) AS top_count FROM cells WHERE value IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY top_count DESC, value) = 1
)
SELECT column_name, count(*) AS row_count, count(*) - count(value) AS nulls, count(*) FILTER (value = '') AS empties,
    count(DISTINCT value) AS distinct_values, min(length(value))::int AS min_length,
    max(length(value))::int AS max_length, min(top_value) AS top_value, coalesce(min(top_count), 0) AS top_count
FROM cells LEFT JOIN tops USING (column_name) GROUP BY column_name
