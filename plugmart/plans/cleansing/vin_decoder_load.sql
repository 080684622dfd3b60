-- The description that most records of each chassis prefix give.
SELECT vin, make, model, model_year, sum(count(*)) OVER (PARTITION BY vin)::bigint AS records, count(*) AS agreeing,
    count(*) OVER (PARTITION BY vin) AS variants
FROM (SELECT DISTINCT * FROM ev_registration)
WHERE vin <> '' AND make <> '' AND model <> '' AND model_year <> ''
GROUP BY vin, make, model, model_year
QUALIFY row_number() OVER (PARTITION BY vin ORDER BY agreeing DESC, make, model, model_year) = 1
