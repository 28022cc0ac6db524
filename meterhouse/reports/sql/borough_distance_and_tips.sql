SELECT
    pickup_borough, count(*) AS trips, sum(trip_distance)::DOUBLE / count(*) AS distance_per_trip,
    sum(tip_amount)::DOUBLE / count(*) AS tip_per_trip,
    sum(tip_amount)::DOUBLE / nullif(sum(total_amount), 0) AS tip_share
FROM ${counted_trips}
GROUP BY pickup_borough
