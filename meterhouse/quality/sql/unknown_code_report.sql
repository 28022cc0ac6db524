SELECT
    column_name, code_value, count(*) AS trips, sum(total_amount)::DECIMAL(20, 2) AS lost_revenue,
    min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM ${dedup_trips}
UNPIVOT INCLUDE NULLS (
    code_value FOR column_name IN (pickup_location_id, dropoff_location_id, payment_type, rate_code_id)
)
WHERE CASE column_name
    WHEN 'payment_type' THEN code_value IN (SELECT payment_type_id FROM dim_payment_type)
    WHEN 'rate_code_id' THEN code_value IN (SELECT rate_code_id FROM dim_rate_code)
    ELSE code_value IN (SELECT location_id FROM dim_location)
END IS NOT TRUE
GROUP BY ALL
