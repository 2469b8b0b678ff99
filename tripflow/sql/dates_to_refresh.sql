-- Trip dates touched by rows landed since 2026-02-20 UTC, with row counts.
WITH fresh AS (
    SELECT start_time::DATE AS d0,
           CASE WHEN end_time IS NOT NULL AND end_time::DATE > start_time::DATE THEN end_time::DATE
                ELSE start_time::DATE END AS d1
    FROM trip_history WHERE epoch_us(ingested_at) >= epoch_us(TIMESTAMP '2026-02-20 00:00:00')
)
SELECT unnest(generate_series(d0, d1, INTERVAL '1 day'))::DATE AS trip_date, count(*) AS new_rows
FROM fresh GROUP BY 1
