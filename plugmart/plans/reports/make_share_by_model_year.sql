-- Each make's share of a model year and of the year before.
WITH cars AS (
    SELECT make, try_cast(regexp_extract(model_year, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS int) AS year
    FROM ev_registration
), shares AS (
    SELECT year AS model_year, make, count(*) AS registrations,
        count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
    FROM cars WHERE year IS NOT NULL GROUP BY year, make
)
SELECT *, (
    SELECT sum(if(p.make IS NOT DISTINCT FROM s.make, p.share, 0)) FROM shares p WHERE p.model_year = s.model_year - 1
) AS previous_share
FROM shares s
