SELECT
    rate_code_id, rate_code_name, is_weekend, count(trip_id) AS trips, avg(passenger_count) AS mean_passengers,
    (sum(fare_amount) FILTER (fare_amount > 0 AND trip_distance > 0))::DOUBLE
        / sum(trip_distance) FILTER (fare_amount > 0 AND trip_distance > 0) AS fare_per_mile
FROM (SELECT *, unnest([false, true]) AS is_weekend FROM dim_rate_code)
LEFT JOIN ${dated_trips} USING (rate_code_id, is_weekend)
GROUP BY ALL
