-- The 10 busiest 0.01-degree pickup cells per hour.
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
), cells AS (
    SELECT make_timestamp((epoch_us(start_time) // 3600000000) * 3600000000) AS window_start,
           floor(start_lat * 100)::BIGINT AS cell_lat, floor(start_lon * 100)::BIGINT AS cell_lon,
           count(*) AS pickups
    FROM clean WHERE start_lat IS NOT NULL AND start_lon IS NOT NULL GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY pickups DESC, cell_lat, cell_lon)::INTEGER AS rank
    FROM cells
)
SELECT window_start, window_start + INTERVAL '1 hour' AS window_end, cell_lat, cell_lon, pickups, rank
FROM ranked WHERE rank <= 10
