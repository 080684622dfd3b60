-- Every subtotal over vehicle type, eligibility and model year.
WITH cars AS (
    SELECT electric_vehicle_type, clean_alternative_fuel_vehicle_eligibility AS eligibility, model_year,
        try_cast(regexp_extract(electric_range, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS int) AS miles
    FROM ev_registration
)
SELECT grouping(electric_vehicle_type, eligibility, model_year)::int AS rolled_up, electric_vehicle_type, eligibility,
    model_year, count(*) AS registrations, count(*) FILTER (miles > 0) AS known_ranges,
    avg(miles) FILTER (miles > 0) AS mean_range
FROM cars GROUP BY CUBE (electric_vehicle_type, eligibility, model_year)
