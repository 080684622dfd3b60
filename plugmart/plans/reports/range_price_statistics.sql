-- Exact distributions of the positive ranges and prices.
WITH measured AS (
    SELECT make, electric_vehicle_type, measure,
        try_cast(regexp_extract(raw, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS int) AS value
    FROM ev_registration UNPIVOT (raw FOR measure IN (electric_range, base_msrp))
)
SELECT make, electric_vehicle_type, measure, count(*) AS known, min(value) AS minimum, max(value) AS maximum,
    avg(value) AS mean, list(value ORDER BY value)[(count(*) + 1) // 2] AS median,
    list(value ORDER BY value)[(9 * count(*) + 9) // 10] AS p90
FROM measured WHERE value > 0 GROUP BY ALL
