-- Registration problems per distinct (vehicle_id, received_at).
WITH regs AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id, received_at ORDER BY
        vehicle_identification_number, vehicle_license_plate, vehicle_make, vehicle_model, vehicle_category, vehicle_model_year) AS k FROM vehicles) WHERE k = 1
), vin AS (
    SELECT *, vehicle_identification_number AS v,
           regexp_full_match(coalesce(vehicle_identification_number, ''), '[0-9A-HJ-NPR-Z]{17}') AS well_formed
    FROM regs
), checked AS (
    SELECT *, CASE WHEN well_formed THEN (
        SELECT sum(substr(translate(v, 'ABCDEFGHJKLMNPRSTUVWXYZ', '12345678123457923456789'), i, 1)::INTEGER
                   * [8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2][i]) % 11
        FROM range(1, 18) AS r(i)) END AS s
    FROM vin
)
SELECT vehicle_id, received_at, issue FROM (
    SELECT vehicle_id, received_at, 'bad_vin' AS issue, NOT coalesce(well_formed AND
           substr(v, 9, 1) = CASE WHEN s = 10 THEN 'X' ELSE s::VARCHAR END, false) AS bad FROM checked
    UNION ALL SELECT vehicle_id, received_at, 'bad_model_year',
           NOT coalesce(regexp_full_match(vehicle_model_year, 'MY[0-9]{4}'), false) FROM checked
    UNION ALL SELECT vehicle_id, received_at, 'missing_category',
           vehicle_category IS NULL OR trim(vehicle_category) = '' FROM checked
    UNION ALL SELECT vehicle_id, received_at, 'untidy_make',
           vehicle_make IS NOT NULL AND vehicle_make <> trim(vehicle_make) FROM checked
) WHERE bad
