-- The stored facts that the summary counts, with its labels.
SELECT
    f.*, m.cal_year AS year, m.cal_quarter AS quarter, m.cal_month AS month,
    a.borough AS pickup_borough, b.borough AS dropoff_borough, p.payment_type_name AS payment_type
FROM fact_trip f
JOIN dim_datetime m ON m.datetime_id = f.pickup_datetime_id
JOIN dim_location a ON a.location_id = f.pickup_location_id
JOIN dim_location b ON b.location_id = f.dropoff_location_id
JOIN dim_payment_type p USING (payment_type_id)
