-- The distinct addresses.
SELECT DISTINCT county, city, state, postal_code FROM ev_registration
