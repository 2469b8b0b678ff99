-- One row per valid trip (earliest delivery) with its trip date.
WITH records AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS dup FROM ride_messages)
    WHERE dup = 1
), bodies AS (
    SELECT "partition", "offset", "timestamp", value,
           CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL ELSE try(decode(value)) END AS txt
    FROM records
), outer_kind AS (
    SELECT *, CASE WHEN json_valid(txt) THEN json_type(txt) END AS outer_type FROM bodies
), objects AS (
    SELECT *,
           CASE outer_type WHEN 'OBJECT' THEN 'json' WHEN 'VARCHAR' THEN 'repr' END AS kind,
           CASE WHEN outer_type = 'OBJECT' THEN txt
                WHEN outer_type = 'VARCHAR' THEN
                    replace(replace(replace(regexp_replace(regexp_replace(
                        regexp_replace(txt::JSON ->> '$', 'Decimal\(''([^'']*)''\)', '\1', 'g'),
                        '([:\(,]\s*)None(\s*[,}\)])', '\1null\2', 'g'),
                        '([:\(,]\s*)None(\s*[,}\)])', '\1null\2', 'g'), '(', '['), ')', ']'), '''', '"')
           END AS candidate
    FROM outer_kind
), decoded AS (
    SELECT "partition", "offset", "timestamp", value,
           CASE WHEN ok THEN kind END AS body_format,
           CASE WHEN ok THEN candidate END AS obj
    FROM (SELECT *, CASE WHEN json_valid(candidate) THEN json_type(candidate) = 'OBJECT' ELSE false END AS ok
          FROM objects)
), fields AS (
    SELECT "partition", "offset", "timestamp", value, body_format,
           obj ->> '$.trip_id' AS trip_id, obj ->> '$.start_time' AS start_text, obj ->> '$.end_time' AS end_text,
           CASE WHEN json_type(obj -> '$.start_location') = 'ARRAY' THEN obj -> '$.start_location' END AS sloc,
           CASE WHEN json_type(obj -> '$.end_location') = 'ARRAY' THEN obj -> '$.end_location' END AS eloc,
           (obj -> '$.start_location') IS NOT NULL AND json_type(obj -> '$.start_location') <> 'NULL' AS has_sloc,
           (obj -> '$.end_location') IS NOT NULL AND json_type(obj -> '$.end_location') <> 'NULL' AS has_eloc,
           obj ->> '$.status' AS status, obj ->> '$.customer_id' AS customer_id,
           obj ->> '$.driver_id' AS driver_id, obj ->> '$.vehicle_id' AS vehicle_id
    FROM decoded
), typed AS (
    SELECT *, TRY_CAST(start_text AS TIMESTAMP) AS start_time, TRY_CAST(end_text AS TIMESTAMP) AS end_time,
           TRY_CAST(sloc ->> '$[0]' AS DECIMAL(10,7)) AS start_lat, TRY_CAST(sloc ->> '$[1]' AS DECIMAL(10,7)) AS start_lon,
           TRY_CAST(eloc ->> '$[0]' AS DECIMAL(10,7)) AS end_lat, TRY_CAST(eloc ->> '$[1]' AS DECIMAL(10,7)) AS end_lon
    FROM fields
), conformed AS (
    SELECT *,
        CASE WHEN body_format IS NULL THEN 'undecodable'
             WHEN trip_id IS NULL OR start_text IS NULL OR end_text IS NULL OR NOT has_sloc OR NOT has_eloc
                  OR status IS NULL THEN 'missing_field'
             WHEN start_time IS NULL OR end_time IS NULL THEN 'bad_timestamp'
             WHEN NOT (epoch_us(end_time) - epoch_us(start_time) BETWEEN 600000000 AND 3600000000) THEN 'bad_duration'
             WHEN NOT coalesce(json_array_length(sloc) = 2 AND json_array_length(eloc) = 2
                  AND start_lat BETWEEN -90 AND 90 AND start_lon BETWEEN -180 AND 180
                  AND end_lat BETWEEN -90 AND 90 AND end_lon BETWEEN -180 AND 180, false) THEN 'bad_location'
        END AS reject_reason
    FROM typed
), valid AS (SELECT * FROM conformed WHERE reject_reason IS NULL),
firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY "timestamp", "partition", "offset") AS k
                   FROM valid) WHERE k = 1
)
SELECT trip_id, start_time, end_time, start_lat, start_lon, end_lat, end_lon, status, customer_id, driver_id,
       vehicle_id, start_time::DATE AS trip_date
FROM firsts
