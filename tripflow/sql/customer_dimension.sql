-- Customers from their latest profile with the canonical tier.
WITH latest_user AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC,
            first_name, last_name, user_name, phone_number, user_rating, created_at, is_active, user_type, user_schema_version, email, driver_license_number, driver_rating_count, years_of_experience, vehicle_id, customer_loyalty_status, total_rides, average_fare_amount) AS urn
        FROM user_profiles) WHERE urn = 1
), customers AS (
    SELECT *, CASE lower(trim(customer_loyalty_status))
                WHEN 'bronze' THEN 'Bronze' WHEN 'silver' THEN 'Silver'
                WHEN 'gold' THEN 'Gold' WHEN 'platinum' THEN 'Platinum' END AS tier
    FROM latest_user WHERE lower(trim(user_type)) = 'customer'
)
SELECT user_id, first_name, last_name, email, user_rating, is_active, TRY_CAST(created_at AS TIMESTAMP) AS created_at,
       tier AS customer_loyalty_status, total_rides, average_fare_amount
FROM customers
