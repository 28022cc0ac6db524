SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_month) AS trip_share
FROM (
    SELECT
        pickup_datetime_id // 1000000 AS pickup_month,
        CASE
            WHEN m.datetime_id IS NULL THEN 'unknown pickup_datetime_id'
            WHEN a.location_id IS NULL THEN 'unknown pickup_location_id'
            WHEN b.location_id IS NULL THEN 'unknown dropoff_location_id'
            WHEN p.payment_type_id IS NULL THEN 'unknown payment_type_id'
            ELSE 'counted'
        END AS outcome,
        count(*) AS trips, sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM fact_trip f
    LEFT JOIN dim_datetime m ON m.datetime_id = f.pickup_datetime_id
    LEFT JOIN dim_location a ON a.location_id = f.pickup_location_id
    LEFT JOIN dim_location b ON b.location_id = f.dropoff_location_id
    LEFT JOIN dim_payment_type p ON p.payment_type_id = f.payment_type_id
    GROUP BY ALL
)
