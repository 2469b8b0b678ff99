-- Emails (trimmed, lower-cased) on two or more users' latest profiles.
WITH latest_user AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC,
            first_name, last_name, user_name, phone_number, user_rating, created_at, is_active, user_type, user_schema_version, email, driver_license_number, driver_rating_count, years_of_experience, vehicle_id, customer_loyalty_status, total_rides, average_fare_amount) AS urn
        FROM user_profiles) WHERE urn = 1
)
SELECT lower(trim(email)) AS email, count(DISTINCT user_id) AS users, list_sort(list(DISTINCT user_id)) AS user_ids
FROM latest_user WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT user_id) >= 2
