-- Each customer's profile ride count against observed clean trips.
WITH landings AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC, start_time, end_time, start_lat,
        start_lon, end_lat, end_lon, status, customer_id, driver_id, vehicle_id) AS rn
    FROM trip_history
), clean AS (
    SELECT trip_id, start_time, end_time, start_lat, start_lon, end_lat, end_lon, status,
           customer_id, driver_id, vehicle_id, ingested_at,
           (epoch_us(end_time) - epoch_us(start_time)) // 60000000 AS minutes,
           CASE WHEN start_lat IS NULL OR start_lon IS NULL OR end_lat IS NULL OR end_lon IS NULL THEN NULL
                ELSE round(2 * 6371008.8 * asin(sqrt(least(1.0,
                    pow(sin(radians((end_lat - start_lat)::DOUBLE) / 2), 2)
                    + cos(radians(start_lat::DOUBLE)) * cos(radians(end_lat::DOUBLE))
                      * pow(sin(radians((end_lon - start_lon)::DOUBLE) / 2), 2)))))::BIGINT
           END AS distance_m
    FROM landings
    WHERE rn = 1 AND end_time IS NOT NULL
      AND epoch_us(end_time) - epoch_us(start_time) BETWEEN 600000000 AND 3600000000
), latest_user AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC,
            first_name, last_name, user_name, phone_number, user_rating, created_at, is_active, user_type, user_schema_version, email, driver_license_number, driver_rating_count, years_of_experience, vehicle_id, customer_loyalty_status, total_rides, average_fare_amount) AS urn
        FROM user_profiles) WHERE urn = 1
), customers AS (
    SELECT *, CASE lower(trim(customer_loyalty_status))
                WHEN 'bronze' THEN 'Bronze' WHEN 'silver' THEN 'Silver'
                WHEN 'gold' THEN 'Gold' WHEN 'platinum' THEN 'Platinum' END AS tier
    FROM latest_user WHERE lower(trim(user_type)) = 'customer'
), per AS (
    SELECT customer_id AS user_id, count(*) AS trips FROM clean WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT user_id, tier, total_rides AS profile_total_rides, coalesce(trips, 0)::BIGINT AS observed_trips,
       (total_rides - coalesce(trips, 0))::BIGINT AS difference
FROM customers LEFT JOIN per USING (user_id)
