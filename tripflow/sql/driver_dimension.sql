-- Drivers from their latest profile, with whether their vehicle is registered.
WITH latest_user AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC,
            first_name, last_name, user_name, phone_number, user_rating, created_at, is_active, user_type, user_schema_version, email, driver_license_number, driver_rating_count, years_of_experience, vehicle_id, customer_loyalty_status, total_rides, average_fare_amount) AS urn
        FROM user_profiles) WHERE urn = 1
)
SELECT user_id, first_name, last_name, email, phone_number, user_rating, is_active, driver_license_number,
       driver_rating_count, years_of_experience, vehicle_id,
       coalesce(vehicle_id IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL), false) AS vehicle_known
FROM latest_user WHERE lower(trim(user_type)) = 'driver'
