-- The five most registered models of each county.
SELECT state, county, row_number() OVER (PARTITION BY state, county ORDER BY count(*) DESC, make, model)::int AS place,
    make, model, count(*) AS registrations, count(*) / sum(count(*)) OVER (PARTITION BY state, county) AS share
FROM ev_registration WHERE state IS NOT NULL AND county IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL
GROUP BY state, county, make, model
QUALIFY place <= 5
