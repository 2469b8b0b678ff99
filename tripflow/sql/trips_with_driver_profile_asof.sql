-- Each clean trip with the driver's profile version in effect at its start.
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
), cand AS (
    SELECT c.trip_id, c.driver_id, c.start_time, p.received_at AS profile_received_at, p.user_rating, p.is_active,
           p.years_of_experience, p.vehicle_id AS profile_vehicle_id,
           row_number() OVER (PARTITION BY c.trip_id ORDER BY p.received_at DESC NULLS LAST) AS k
    FROM clean c LEFT JOIN user_profiles p
      ON p.user_id = c.driver_id AND epoch_us(p.received_at) <= epoch_us(c.start_time)
)
SELECT trip_id, driver_id, start_time, profile_received_at, user_rating, is_active, years_of_experience,
       profile_vehicle_id
FROM cand WHERE k = 1
