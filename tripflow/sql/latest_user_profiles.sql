-- One row per user: the latest version, type normalised, created_at parsed.
WITH latest_user AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC,
            first_name, last_name, user_name, phone_number, user_rating, created_at, is_active, user_type, user_schema_version, email, driver_license_number, driver_rating_count, years_of_experience, vehicle_id, customer_loyalty_status, total_rides, average_fare_amount) AS urn
        FROM user_profiles) WHERE urn = 1
)
SELECT user_id, first_name, last_name, user_name, phone_number, user_rating,
       TRY_CAST(created_at AS TIMESTAMP) AS created_at, is_active, lower(trim(user_type)) AS user_type,
       user_schema_version, email, driver_license_number, driver_rating_count, years_of_experience, vehicle_id,
       customer_loyalty_status, total_rides, average_fare_amount, received_at
FROM latest_user
