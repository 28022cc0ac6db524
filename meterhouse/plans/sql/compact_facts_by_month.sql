-- Without file_count, whose values are not fixed.
SELECT
    pickup_datetime_id // 1000000 AS pickup_month, count(*) AS trips,
    min(trip_id) AS min_trip_id, max(trip_id) AS max_trip_id,
    sum(total_amount)::DECIMAL(20, 2) AS total_revenue, sum(trip_distance)::DECIMAL(20, 2) AS total_distance
FROM fact_trip
GROUP BY ALL
