-- Each record's range, or the lower median among the most similar cars.
WITH cars AS (
    SELECT DISTINCT sid, make, model, model_year, electric_vehicle_type,
        try_cast(regexp_extract(electric_range, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS int) AS miles
    FROM ev_registration
), by_year AS (
    SELECT make, model, model_year, quantile_disc(miles, 0.5) AS of_year FROM cars WHERE miles > 0 GROUP BY ALL
), by_model AS (
    SELECT make, model, quantile_disc(miles, 0.5) AS of_model FROM cars WHERE miles > 0 GROUP BY ALL
), by_type AS (
    SELECT electric_vehicle_type, quantile_disc(miles, 0.5) AS of_type FROM cars WHERE miles > 0 GROUP BY ALL
)
SELECT sid, CASE WHEN miles > 0 THEN miles ELSE coalesce(of_year, of_model, of_type) END AS filled_range,
    CASE WHEN miles > 0 THEN 'own' WHEN of_year > 0 THEN 'model_year' WHEN of_model > 0 THEN 'model'
        WHEN of_type > 0 THEN 'type' ELSE 'none' END AS source
FROM cars
LEFT JOIN by_year USING (make, model, model_year)
LEFT JOIN by_model USING (make, model)
LEFT JOIN by_type USING (electric_vehicle_type)
