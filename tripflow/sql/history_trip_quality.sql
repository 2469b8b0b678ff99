-- Daily quality report over all landed rows.
WITH base AS (SELECT *, start_time::DATE AS trip_date FROM trip_history),
whole AS (
    SELECT trip_date, trip_id, start_time, end_time, start_lat, start_lon, end_lat, end_lon, status,
           customer_id, driver_id, vehicle_id, ingested_at, count(*) AS n
    FROM base GROUP BY ALL
),
relanded AS (
    SELECT trip_date, count(DISTINCT trip_id) AS relanded FROM (
        SELECT trip_date, trip_id FROM whole
        GROUP BY trip_date, trip_id, start_time, end_time, start_lat, start_lon, end_lat, end_lon, status,
                 customer_id, driver_id, vehicle_id
        HAVING count(*) > 1) GROUP BY 1
),
stats AS (
    SELECT trip_date, count(*) AS rows, count(DISTINCT trip_id) AS trips,
           count(*) FILTER (WHERE end_time IS NULL) AS null_end_time,
           count(*) FILTER (WHERE end_time IS NOT NULL AND NOT (epoch_us(end_time) - epoch_us(start_time)
                            BETWEEN 600000000 AND 3600000000)) AS bad_duration,
           count(*) FILTER (WHERE start_lat IS NULL OR start_lon IS NULL) AS null_pickup,
           count(*) FILTER (WHERE vehicle_id IS NULL) AS null_vehicle,
           count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
           count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(start_time) > 3600000000) AS late_rows
    FROM base GROUP BY 1
),
distinct_rows AS (SELECT trip_date, count(*) AS d FROM whole GROUP BY 1)
SELECT s.trip_date, s.rows, s.trips, (s.rows - d.d)::BIGINT AS repeated_rows,
       coalesce(r.relanded, 0)::BIGINT AS relanded, s.null_end_time, s.bad_duration, s.null_pickup,
       s.null_vehicle, s.null_customer, s.late_rows
FROM stats s JOIN distinct_rows d USING (trip_date) LEFT JOIN relanded r USING (trip_date)
