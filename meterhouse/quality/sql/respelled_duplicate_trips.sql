SELECT *, (total_amount * (spellings - 1))::DECIMAL(20, 2) AS excess_revenue
FROM (
    SELECT
        pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, vendor_id, trip_distance,
        total_amount, count(DISTINCT trip_key) AS spellings, min(trip_key) AS first_key
    FROM ${clean_trips}
    GROUP BY ALL
)
WHERE spellings > 1
