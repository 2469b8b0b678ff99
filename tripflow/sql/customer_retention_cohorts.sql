-- Weekly cohorts by first trip week (Monday) and customers active each later week.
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
), weeks AS (
    SELECT DISTINCT customer_id, date_trunc('week', start_time)::DATE AS week FROM clean WHERE customer_id IS NOT NULL
), cohorts AS (SELECT customer_id, min(week) AS cohort_week FROM weeks GROUP BY 1),
active AS (
    SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_offset, count(*) AS customers
    FROM weeks JOIN cohorts USING (customer_id) GROUP BY 1, 2
)
SELECT a.cohort_week, a.week_offset, a.customers, s.customers AS cohort_size
FROM active a JOIN active s ON s.cohort_week = a.cohort_week AND s.week_offset = 0
