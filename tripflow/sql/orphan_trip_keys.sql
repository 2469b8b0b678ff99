-- Clean trip keys that no profile or registration knows.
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
), keys AS (
    SELECT trip_id, 'customer' AS key_kind, customer_id AS key_value FROM clean
    UNION ALL SELECT trip_id, 'driver', driver_id FROM clean
    UNION ALL SELECT trip_id, 'vehicle', vehicle_id FROM clean
)
SELECT * FROM keys k
WHERE key_value IS NOT NULL AND (
    (key_kind IN ('customer', 'driver') AND NOT EXISTS (SELECT 1 FROM user_profiles p WHERE p.user_id = k.key_value))
 OR (key_kind = 'vehicle' AND NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = k.key_value)))
