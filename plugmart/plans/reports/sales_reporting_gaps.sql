-- The months between consecutive reported months of a series.
WITH cells AS (
    SELECT outlet_id, make, model, logo, cell,
        make_date(2000 + right(name, 2)::int, list_position(
            ['janv', 'feb', 'mars', 'apr', 'may', 'juin', 'juil', 'aug', 'sept', 'oct', 'nov', 'dec'],
            split_part(name, '_', 1)
        ), 1) AS month,
        try_cast(regexp_extract(cell, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS int) AS units
    FROM ev_sales UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (outlet_id, make, model, logo))))
), reported AS (
    SELECT outlet_id, make, model, month, sum(units)::bigint AS units FROM cells WHERE units IS NOT NULL GROUP BY ALL
)
SELECT outlet_id, make, model, (month + INTERVAL 1 MONTH)::date AS first_month,
    (lead(month) OVER series - INTERVAL 1 MONTH)::date AS last_month,
    (date_diff('month', month, lead(month) OVER series) - 1)::int AS months, units AS units_before,
    lead(units) OVER series AS units_after
FROM reported
WINDOW series AS (PARTITION BY outlet_id, make, model ORDER BY month)
QUALIFY months > 0
