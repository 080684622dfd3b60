-- Units sold and cars registered per cleaned name and year.
WITH cells AS (
    SELECT outlet_id, make, model, logo, cell,
        make_date(2000 + right(name, 2)::int, list_position(
            ['janv', 'feb', 'mars', 'apr', 'may', 'juin', 'juil', 'aug', 'sept', 'oct', 'nov', 'dec'],
            split_part(name, '_', 1)
        ), 1) AS month,
        try_cast(regexp_extract(cell, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS int) AS units
    FROM ev_sales UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (outlet_id, make, model, logo))))
), facts AS (
    SELECT make, model, year(month)::int AS year, units, 0 AS cars FROM cells WHERE units IS NOT NULL
    UNION ALL
    SELECT make, model, try_cast(regexp_extract(model_year, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS int),
        NULL, 1
    FROM ev_registration
), cleaned AS (
    SELECT nullif(upper(trim(regexp_replace(make, '[[:space:]]+', ' ', 'g'), ' ')), '') AS make,
        nullif(upper(trim(regexp_replace(model, '[[:space:]]+', ' ', 'g'), ' ')), '') AS model, year, units, cars
    FROM facts
)
SELECT make, model, year, sum(units)::bigint AS units_sold, sum(cars)::bigint AS registrations,
    CASE WHEN sum(units) > 0 THEN sum(cars) / sum(units) END AS ratio
FROM cleaned WHERE make IS NOT NULL AND model IS NOT NULL AND year BETWEEN 2012 AND 2019 GROUP BY ALL
