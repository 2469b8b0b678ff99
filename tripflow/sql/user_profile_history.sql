-- Every profile version with its validity interval.
WITH versions AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, received_at ORDER BY
        first_name, last_name, user_name, phone_number, user_rating, created_at, is_active, user_type, user_schema_version, email, driver_license_number, driver_rating_count, years_of_experience, vehicle_id, customer_loyalty_status, total_rides, average_fare_amount) AS k FROM user_profiles) WHERE k = 1
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY received_at)::INTEGER AS version,
       received_at AS valid_from, lead(received_at) OVER (PARTITION BY user_id ORDER BY received_at) AS valid_to,
       lead(received_at) OVER (PARTITION BY user_id ORDER BY received_at) IS NULL AS is_current,
       lower(trim(user_type)) AS user_type, user_rating, is_active, email, vehicle_id, driver_rating_count,
       customer_loyalty_status, total_rides
FROM versions
