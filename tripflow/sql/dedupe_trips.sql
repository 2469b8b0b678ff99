-- Landed trips once per trip_id, the latest ingested_at winning.
SELECT trip_id, start_time, end_time, start_lat, start_lon, end_lat, end_lon, status,
       customer_id, driver_id, vehicle_id, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC, start_time, end_time, start_lat,
        start_lon, end_lat, end_lon, status, customer_id, driver_id, vehicle_id) AS rn FROM trip_history)
WHERE rn = 1
