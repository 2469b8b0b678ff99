-- Per hour and vehicle category: clean trips, minutes, distinct vehicles.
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
), latest_vehicle AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY received_at DESC,
            vehicle_identification_number, vehicle_license_plate, vehicle_make, vehicle_model, vehicle_category, vehicle_model_year) AS vrn
        FROM vehicles) WHERE vrn = 1
)
SELECT make_timestamp((epoch_us(c.start_time) // 3600000000) * 3600000000) AS window_start,
       make_timestamp((epoch_us(c.start_time) // 3600000000) * 3600000000) + INTERVAL '1 hour' AS window_end,
       v.vehicle_category, count(*) AS trips, sum(minutes)::BIGINT AS total_minutes,
       count(DISTINCT c.vehicle_id) AS distinct_vehicles
FROM clean c LEFT JOIN latest_vehicle v ON v.vehicle_id = c.vehicle_id GROUP BY 1, 2, 3
