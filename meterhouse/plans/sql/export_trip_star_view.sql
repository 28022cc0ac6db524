SELECT
    t.trip_id, m.full_datetime AS pickup_datetime, n.full_datetime AS dropoff_datetime, m.day_of_week, m.is_weekend,
    t.pickup_borough, a.zone_name AS pickup_zone, t.dropoff_borough, b.zone_name AS dropoff_zone,
    t.payment_type AS payment_type_name, r.rate_code_name,
    t.passenger_count, t.trip_distance, t.tip_amount, t.total_amount
FROM ${counted_trips} t
JOIN dim_datetime m ON m.datetime_id = t.pickup_datetime_id
JOIN dim_location a ON a.location_id = t.pickup_location_id
JOIN dim_location b ON b.location_id = t.dropoff_location_id
LEFT JOIN dim_datetime n ON n.datetime_id = t.dropoff_datetime_id
LEFT JOIN dim_rate_code r USING (rate_code_id)
