SELECT
    year, quarter, month, pickup_borough, dropoff_borough, payment_type, count(*) AS total_trips,
    sum(total_amount)::DECIMAL(15, 2) AS total_revenue, sum(tip_amount)::DECIMAL(15, 2) AS total_tip,
    sum(trip_distance)::DECIMAL(15, 2) AS total_distance
FROM ${counted_trips}
GROUP BY ALL
