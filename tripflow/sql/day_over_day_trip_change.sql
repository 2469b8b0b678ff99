-- Daily clean trips against the previous day.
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
), per AS (
    SELECT start_time::DATE AS day, count(*) AS trips FROM clean GROUP BY 1
), cal AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL '1 day'))::DATE AS day FROM per
), daily AS (
    SELECT cal.day, coalesce(per.trips, 0)::BIGINT AS trips FROM cal LEFT JOIN per USING (day)
), lagged AS (SELECT day, trips, lag(trips) OVER (ORDER BY day) AS prev_trips FROM daily)
SELECT day, trips, prev_trips, trips - prev_trips AS change,
       CASE WHEN prev_trips IS NULL OR prev_trips = 0 THEN NULL ELSE (trips - prev_trips) / prev_trips::DOUBLE END AS pct_change
FROM lagged
