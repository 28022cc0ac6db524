WITH quartiles AS (
    SELECT
        pickup_location_id, dropoff_location_id, rate_code_id, count(*) AS group_trips,
        list(fare_amount ORDER BY fare_amount)[(count(*) + 3) // 4] AS q1_fare,
        list(fare_amount ORDER BY fare_amount)[(count(*) * 3 + 3) // 4] AS q3_fare
    FROM fact_trip
    WHERE fare_amount IS NOT NULL
    GROUP BY pickup_location_id, dropoff_location_id, rate_code_id
    HAVING count(*) >= 5
)
SELECT
    trip_id, pickup_location_id, dropoff_location_id, rate_code_id, fare_amount, group_trips, q1_fare, q3_fare,
    if(fare_amount > q3_fare, 'high', 'low') AS side
FROM fact_trip JOIN quartiles USING (pickup_location_id, dropoff_location_id, rate_code_id)
WHERE fare_amount NOT BETWEEN q1_fare - 3 * (q3_fare - q1_fare) AND q3_fare + 3 * (q3_fare - q1_fare)
