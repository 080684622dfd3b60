-- The rows that name each utility first or second.
WITH cars AS (
    SELECT electric_vehicle_type, postal_code, string_split_regex(electric_utility, '\|\|?') AS pieces
    FROM ev_registration
)
SELECT utility, electric_vehicle_type, count(*) FILTER (utility = pieces[1]) AS as_first,
    count(*) FILTER (utility = pieces[2]) AS as_second, count(*) AS registrations,
    count(DISTINCT postal_code) AS postal_codes
FROM cars, unnest(list_distinct(pieces[1:2])) AS names(utility) WHERE utility <> '' GROUP BY ALL
