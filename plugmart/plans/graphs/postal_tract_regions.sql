-- Each postal code with the least postal code that it can reach through shared tracts.
WITH RECURSIVE pairs AS (
    SELECT postal_code, census_tract_2020, count(*) AS cars FROM ev_registration
    WHERE regexp_full_match(postal_code, '\d{5}') AND census_tract_2020 <> '' GROUP BY ALL
), edges AS (
    SELECT DISTINCT a.postal_code AS a, b.postal_code AS b FROM pairs a JOIN pairs b USING (census_tract_2020)
), reached AS (
    SELECT a, a AS b FROM edges
    UNION
    SELECT reached.a, edges.b FROM reached JOIN edges ON edges.a = reached.b
), labels AS (
    SELECT a AS postal_code, min(b) AS label FROM reached GROUP BY a
), sizes AS (
    SELECT label, count(DISTINCT postal_code) AS postal_codes, count(DISTINCT census_tract_2020) AS tracts,
        sum(cars)::bigint AS registrations
    FROM pairs JOIN labels USING (postal_code) GROUP BY label
)
SELECT postal_code, label AS region, postal_codes, tracts, registrations FROM labels JOIN sizes USING (label)
