-- Per driver: overlapping pairs of half-open trip intervals and peak concurrency.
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
), d AS (SELECT * FROM clean WHERE driver_id IS NOT NULL),
pairs AS (
    SELECT a.driver_id, count(*) AS overlapping_pairs FROM d a JOIN d b
      ON a.driver_id = b.driver_id AND a.trip_id < b.trip_id
     AND a.start_time < b.end_time AND b.start_time < a.end_time
    GROUP BY 1
),
conc AS (
    SELECT a.driver_id, a.trip_id, count(*) AS covering FROM d a JOIN d b
      ON a.driver_id = b.driver_id AND b.start_time <= a.start_time AND a.start_time < b.end_time
    GROUP BY 1, 2
),
trips AS (SELECT driver_id, count(*) AS trips FROM d GROUP BY 1)
SELECT t.driver_id, t.trips, p.overlapping_pairs, (SELECT max(covering) FROM conc c WHERE c.driver_id = t.driver_id)::INTEGER AS max_concurrent
FROM trips t JOIN pairs p USING (driver_id)
