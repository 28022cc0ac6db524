SELECT DISTINCT trip_key, pickup_location_id, pickup_datetime, total_amount
FROM ${clean_trips}
WHERE pickup_location_id IS NOT NULL
