-- Each make's units, share, place and outlets per quarter.
WITH cells AS (
    SELECT outlet_id, make, model, logo, cell,
        make_date(2000 + right(name, 2)::int, list_position(
            ['janv', 'feb', 'mars', 'apr', 'may', 'juin', 'juil', 'aug', 'sept', 'oct', 'nov', 'dec'],
            split_part(name, '_', 1)
        ), 1) AS month,
        try_cast(regexp_extract(cell, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS int) AS units
    FROM ev_sales UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (outlet_id, make, model, logo))))
), by_outlet AS (
    SELECT year(month)::int AS year, quarter(month)::int AS quarter, make, outlet_id, sum(units) AS sold
    FROM cells WHERE units IS NOT NULL GROUP BY ALL
)
SELECT year, quarter, make, sum(sold)::bigint AS units,
    CASE WHEN sum(sum(sold)) OVER market > 0 THEN sum(sold) / sum(sum(sold)) OVER market END AS share,
    rank() OVER (market ORDER BY sum(sold) DESC)::int AS place, count(*) FILTER (sold > 0) AS outlets
FROM by_outlet GROUP BY year, quarter, make
WINDOW market AS (PARTITION BY year, quarter)
