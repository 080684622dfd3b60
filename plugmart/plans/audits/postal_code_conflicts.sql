-- The places under a postal code other than its most frequent one.
SELECT postal_code, state, county, city, count(*) AS registrations,
    count(*) / sum(count(*)) OVER (PARTITION BY postal_code) AS share, first_value(state) OVER ranking AS usual_state,
    first_value(county) OVER ranking AS usual_county, first_value(city) OVER ranking AS usual_city
FROM ev_registration WHERE postal_code <> '' GROUP BY postal_code, state, county, city
WINDOW ranking AS (
    PARTITION BY postal_code ORDER BY count(*) DESC, state NULLS LAST, county NULLS LAST, city NULLS LAST
)
QUALIFY row_number() OVER ranking > 1
