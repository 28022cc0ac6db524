SELECT * FROM (
    SELECT
        stored.trip_id AS trip_id,
        stored.pickup_datetime_id AS old_pickup_datetime_id, stored.dropoff_datetime_id AS old_dropoff_datetime_id,
        if(length(old_pickup_datetime_id::VARCHAR) = 12
                AND try_strptime(old_pickup_datetime_id::VARCHAR, '%Y%m%d%H%M') IS NOT NULL,
            old_pickup_datetime_id, coalesce(k.pickup_datetime_id, old_pickup_datetime_id)) AS pickup_datetime_id,
        if(length(old_dropoff_datetime_id::VARCHAR) = 12
                AND try_strptime(old_dropoff_datetime_id::VARCHAR, '%Y%m%d%H%M') IS NOT NULL,
            old_dropoff_datetime_id, coalesce(k.dropoff_datetime_id, old_dropoff_datetime_id)) AS dropoff_datetime_id
    FROM ${values_in_keys} k
)
WHERE pickup_datetime_id IS DISTINCT FROM old_pickup_datetime_id
    OR dropoff_datetime_id IS DISTINCT FROM old_dropoff_datetime_id
