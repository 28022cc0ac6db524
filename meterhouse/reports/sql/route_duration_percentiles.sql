SELECT
    pickup_location_id, dropoff_location_id, n AS trips, sorted[(n * 50 + 99) // 100] AS p50_minutes,
    sorted[(n * 90 + 99) // 100] AS p90_minutes, sorted[(n * 99 + 99) // 100] AS p99_minutes, sorted[n] AS max_minutes
FROM (
    SELECT pickup_location_id, dropoff_location_id, count(*) AS n, list(duration ORDER BY duration) AS sorted
    FROM ${timed_trips}
    WHERE duration >= 0 AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
    GROUP BY ALL
)
