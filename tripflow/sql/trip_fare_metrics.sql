-- Fares charged per loyalty tier, from each trip's latest closing report.
WITH trips AS (
    SELECT * FROM trip_history
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC, start_time, end_time, customer_id) = 1
), clean AS (
    SELECT * FROM trips
    WHERE end_time IS NOT NULL AND end_time - start_time BETWEEN INTERVAL 10 MINUTE AND INTERVAL 60 MINUTE
), fares AS (
    SELECT trip_id, fare_amount FROM trip_closings
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, fare_amount) = 1
), tiers AS (
    SELECT user_id,
           CASE lower(trim(customer_loyalty_status)) WHEN 'bronze' THEN 'Bronze' WHEN 'silver' THEN 'Silver'
                WHEN 'gold' THEN 'Gold' WHEN 'platinum' THEN 'Platinum' END AS tier
    FROM user_profiles
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC, customer_loyalty_status) = 1
)
SELECT tier, count(*) AS trips, sum(fare_amount)::DECIMAL(17,2) AS total_fare,
       sum(fare_amount)::DOUBLE / count(*) AS mean_fare
FROM clean JOIN fares USING (trip_id) LEFT JOIN tiers ON customer_id = user_id
WHERE fare_amount IS NOT NULL
GROUP BY tier
