SELECT trip_id, column_name, missing_id
FROM (UNPIVOT fact_trip ON COLUMNS('_(datetime|location|type|code)_id$') INTO NAME column_name VALUE missing_id)
WHERE CASE
    WHEN column_name LIKE '%datetime_id' THEN missing_id NOT IN (SELECT datetime_id FROM dim_datetime)
    WHEN column_name LIKE '%location_id' THEN missing_id NOT IN (SELECT location_id FROM dim_location)
    WHEN column_name = 'payment_type_id' THEN missing_id NOT IN (SELECT payment_type_id FROM dim_payment_type)
    ELSE missing_id NOT IN (SELECT rate_code_id FROM dim_rate_code)
END
