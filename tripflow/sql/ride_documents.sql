-- Clean trips with their latest vehicle, driver and customer records as structs.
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
            first_name, last_name, user_rating, is_active, years_of_experience, driver_rating_count,
            customer_loyalty_status) AS urn
        FROM user_profiles) WHERE urn = 1
), latest_vehicle AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY received_at DESC,
            vehicle_make, vehicle_model, vehicle_category, vehicle_model_year) AS vrn
        FROM vehicles) WHERE vrn = 1
)
SELECT c.trip_id, c.start_time, c.end_time, c.start_lat, c.start_lon, c.end_lat, c.end_lon, c.status,
       CASE WHEN v.vehicle_id IS NULL THEN NULL ELSE {'vehicle_id': v.vehicle_id, 'vehicle_make': v.vehicle_make,
            'vehicle_model': v.vehicle_model, 'vehicle_category': v.vehicle_category,
            'vehicle_model_year': v.vehicle_model_year} END AS vehicle,
       CASE WHEN d.user_id IS NULL THEN NULL ELSE {'user_id': d.user_id, 'first_name': d.first_name,
            'last_name': d.last_name, 'user_rating': d.user_rating, 'is_active': d.is_active,
            'years_of_experience': d.years_of_experience, 'driver_rating_count': d.driver_rating_count} END AS driver,
       CASE WHEN u.user_id IS NULL THEN NULL ELSE {'user_id': u.user_id, 'first_name': u.first_name,
            'last_name': u.last_name, 'user_rating': u.user_rating, 'is_active': u.is_active,
            'customer_loyalty_status': u.customer_loyalty_status} END AS customer
FROM clean c
LEFT JOIN latest_vehicle v ON v.vehicle_id = c.vehicle_id
LEFT JOIN latest_user d ON d.user_id = c.driver_id
LEFT JOIN latest_user u ON u.user_id = c.customer_id
