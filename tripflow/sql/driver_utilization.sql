-- Per driver and day: microseconds covered by the union of the driver's trips.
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
), pieces AS (
    SELECT driver_id, trip_id, d::DATE AS day,
           greatest(epoch_us(start_time), epoch_us(d)) AS cs,
           least(epoch_us(end_time), epoch_us(d) + 86400000000) AS ce
    FROM clean, unnest(generate_series(start_time::DATE, (end_time - INTERVAL '1 microsecond')::DATE, INTERVAL '1 day')) AS g(d)
    WHERE driver_id IS NOT NULL AND end_time > start_time
), swept AS (
    SELECT *, max(ce) OVER (PARTITION BY driver_id, day ORDER BY cs, trip_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM pieces
), per AS (
    SELECT driver_id, day, sum(greatest(0, ce - greatest(cs, coalesce(reach, cs))))::BIGINT AS busy_us
    FROM swept GROUP BY 1, 2
)
SELECT driver_id, day, busy_us, busy_us / 86400000000.0 AS utilization FROM per WHERE busy_us > 0
