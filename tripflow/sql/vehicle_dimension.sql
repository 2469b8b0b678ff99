-- Current registration per vehicle with the most frequent spelling of its make.
WITH latest_vehicle AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY received_at DESC,
            vehicle_identification_number, vehicle_license_plate, vehicle_make, vehicle_model, vehicle_category, vehicle_model_year) AS vrn
        FROM vehicles) WHERE vrn = 1
), spellings AS (
    SELECT trim(vehicle_make) AS make, count(*) AS n FROM vehicles WHERE vehicle_make IS NOT NULL GROUP BY 1
), best AS (
    SELECT lower(make) AS make_key, make FROM (
        SELECT make, row_number() OVER (PARTITION BY lower(make) ORDER BY n DESC, make) AS k FROM spellings)
    WHERE k = 1
), stats AS (
    SELECT vehicle_id, min(received_at) AS first_registered_at, count(DISTINCT received_at) AS registrations
    FROM vehicles GROUP BY 1
)
SELECT v.vehicle_id, v.vehicle_identification_number, v.vehicle_license_plate,
       CASE WHEN v.vehicle_make IS NULL THEN NULL ELSE b.make END AS vehicle_make,
       v.vehicle_model, v.vehicle_category, v.vehicle_model_year, s.first_registered_at, s.registrations
FROM latest_vehicle v JOIN stats s USING (vehicle_id)
LEFT JOIN best b ON b.make_key = lower(trim(v.vehicle_make))
