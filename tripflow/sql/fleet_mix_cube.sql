-- Vehicle counts over all combinations of make, category and model year.
WITH latest_vehicle AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY received_at DESC,
            vehicle_identification_number, vehicle_license_plate, vehicle_make, vehicle_model, vehicle_category, vehicle_model_year) AS vrn
        FROM vehicles) WHERE vrn = 1
), v AS (
    SELECT lower(trim(vehicle_make)) AS vehicle_make, vehicle_category, vehicle_model_year FROM latest_vehicle
)
SELECT (4 * grouping(vehicle_make) + 2 * grouping(vehicle_category) + grouping(vehicle_model_year))::INTEGER AS grouping,
       vehicle_make, vehicle_category, vehicle_model_year, count(*) AS vehicles
FROM v GROUP BY CUBE (vehicle_make, vehicle_category, vehicle_model_year)
