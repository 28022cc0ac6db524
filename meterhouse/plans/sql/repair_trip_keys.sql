SELECT *, if(trip_id = kept_trip_id, 'rekeyed', 'deleted') AS repair_action
FROM (
    SELECT
        trip_id, trip_key AS old_key, regexp_replace(trip_key, '\|$', '') AS repaired_key,
        min(trip_id) OVER (PARTITION BY repaired_key) AS kept_trip_id
    FROM fact_trip
)
WHERE trip_id <> kept_trip_id OR old_key <> repaired_key
