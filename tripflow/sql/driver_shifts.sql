-- Shifts per driver: a trip opens one when it starts more than 30 minutes after
-- the latest end among the driver's earlier trips.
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
), ordered AS (
    SELECT driver_id, trip_id, start_time, end_time,
           max(end_time) OVER (PARTITION BY driver_id ORDER BY start_time, trip_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM clean WHERE driver_id IS NOT NULL
), flagged AS (
    SELECT *, sum(CASE WHEN prev_end IS NULL OR start_time > prev_end + INTERVAL '30 minutes' THEN 1 ELSE 0 END)
              OVER (PARTITION BY driver_id ORDER BY start_time, trip_id) AS shift_no
    FROM ordered
)
SELECT driver_id, min(start_time) AS shift_start, max(end_time) AS shift_end, count(*) AS trips
FROM flagged GROUP BY driver_id, shift_no
