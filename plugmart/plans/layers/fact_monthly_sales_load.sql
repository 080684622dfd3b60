-- Units per model and month.
WITH cells AS (
    SELECT outlet_id, make, model, logo, cell,
        make_date(2000 + right(name, 2)::int, list_position(
            ['janv', 'feb', 'mars', 'apr', 'may', 'juin', 'juil', 'aug', 'sept', 'oct', 'nov', 'dec'],
            split_part(name, '_', 1)
        ), 1) AS month,
        try_cast(regexp_extract(cell, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS int) AS units
    FROM ev_sales UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (outlet_id, make, model, logo))))
)
SELECT md5(array_to_string([coalesce(strlen(v) || ':' || v, '-') FOR v IN [
        make, model
    ]], '')) AS model_key,
    make, model, strftime(month, '%Y%m%d')::int AS date_key, year(month)::int AS year, quarter(month)::int AS quarter,
    monthname(month) AS month_name, sum(units)::bigint AS units, count(units) AS cells
FROM cells GROUP BY make, model, month
