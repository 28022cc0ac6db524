SELECT
    location_id, cal_date, direction, count(*) AS trips, sum(passenger_count)::BIGINT AS passengers,
    sum(total_amount)::DECIMAL(20, 2) AS revenue, sum(airport_fee)::DECIMAL(20, 2) AS airport_fees
FROM (
    SELECT *, 'from_airport' AS direction, pickup_location_id AS location_id, pickup_datetime_id AS datetime_id
    FROM fact_trip
    UNION ALL SELECT *, 'to_airport', dropoff_location_id, dropoff_datetime_id FROM fact_trip
)
JOIN dim_location USING (location_id)
JOIN dim_datetime USING (datetime_id)
WHERE service_zone = 'Airport'
GROUP BY ALL
