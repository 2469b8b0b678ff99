-- Per day, the 20 busiest origin-destination pairs of 0.1-degree cells.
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
), pairs AS (
    SELECT start_time::DATE AS day,
           floor(start_lat * 10)::BIGINT AS origin_lat, floor(start_lon * 10)::BIGINT AS origin_lon,
           floor(end_lat * 10)::BIGINT AS dest_lat, floor(end_lon * 10)::BIGINT AS dest_lon, count(*) AS trips
    FROM clean
    WHERE start_lat IS NOT NULL AND start_lon IS NOT NULL AND end_lat IS NOT NULL AND end_lon IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day
             ORDER BY trips DESC, origin_lat, origin_lon, dest_lat, dest_lon)::INTEGER AS rank
    FROM pairs
)
SELECT day, rank, origin_lat, origin_lon, dest_lat, dest_lon, trips FROM ranked WHERE rank <= 20
