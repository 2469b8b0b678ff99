-- Users by type and rating with per-type subtotals and a grand total.
WITH latest_user AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC,
            first_name, last_name, user_name, phone_number, user_rating, created_at, is_active, user_type, user_schema_version, email, driver_license_number, driver_rating_count, years_of_experience, vehicle_id, customer_loyalty_status, total_rides, average_fare_amount) AS urn
        FROM user_profiles) WHERE urn = 1
), typed AS (SELECT lower(trim(user_type)) AS user_type, user_rating FROM latest_user)
SELECT (grouping(user_type) + grouping(user_rating))::INTEGER AS level, user_type, user_rating,
       count(*) AS users, avg(user_rating) AS mean_rating
FROM typed GROUP BY ROLLUP (user_type, user_rating)
