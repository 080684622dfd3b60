-- The distinct makes and models.
SELECT DISTINCT make, model FROM ev_registration
