SELECT *, miles_per_hour / max(miles_per_hour) OVER (PARTITION BY pickup_borough) AS relative_speed
FROM (
    SELECT
        borough AS pickup_borough, is_weekend, cal_hour, count(*) AS trips,
        60 * sum(trip_distance)::DOUBLE / sum(duration) AS miles_per_hour
    FROM ${timed_trips}
    JOIN dim_location ON location_id = pickup_location_id
    WHERE duration BETWEEN 1 AND 180 AND trip_distance > 0 AND trip_distance <= 100
    GROUP BY ALL
)
