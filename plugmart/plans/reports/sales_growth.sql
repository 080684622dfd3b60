-- Each model's monthly units with running totals and growth.
WITH cells AS (
    SELECT outlet_id, make, model, logo, cell,
        make_date(2000 + right(name, 2)::int, list_position(
            ['janv', 'feb', 'mars', 'apr', 'may', 'juin', 'juil', 'aug', 'sept', 'oct', 'nov', 'dec'],
            split_part(name, '_', 1)
        ), 1) AS month,
        try_cast(regexp_extract(cell, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS int) AS units
    FROM ev_sales UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (outlet_id, make, model, logo))))
), monthly AS (
    SELECT make, model, month, coalesce(sum(units), 0)::bigint AS units FROM cells GROUP BY ALL
)
SELECT *, sum(units) OVER (PARTITION BY make, model, year(month) ORDER BY month)::bigint AS year_to_date,
    sum(units) OVER (PARTITION BY make, model ORDER BY month ROWS 11 PRECEDING)::bigint AS trailing_12,
    lag(units, 12) OVER (PARTITION BY make, model ORDER BY month) AS prior_year_units,
    CASE WHEN prior_year_units > 0 THEN (units - prior_year_units) / prior_year_units END AS growth
FROM monthly
