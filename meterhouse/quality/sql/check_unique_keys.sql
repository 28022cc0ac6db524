SELECT key_name, key_value, count(*) AS copies
FROM (
    SELECT 'trip_key' AS key_name, trip_key AS key_value FROM fact_trip
    UNION ALL SELECT 'trip_key', trip_key FROM ${clean_trips}
    UNION ALL SELECT 'trip_id', trip_id::VARCHAR FROM fact_trip
    UNION ALL SELECT 'datetime_id', datetime_id::VARCHAR FROM dim_datetime
    UNION ALL SELECT 'location_id', location_id::VARCHAR FROM dim_location
    UNION ALL SELECT 'payment_type_id', payment_type_id::VARCHAR FROM dim_payment_type
    UNION ALL SELECT 'rate_code_id', rate_code_id::VARCHAR FROM dim_rate_code
    UNION ALL SELECT 'load_id', load_id::VARCHAR FROM load_events WHERE load_status = 'RUNNING'
)
GROUP BY ALL
HAVING count(*) > 1
