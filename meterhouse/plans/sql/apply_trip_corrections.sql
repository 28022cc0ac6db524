WITH latest AS (
    SELECT * EXCLUDE (source_file, place, place_in_file)
    FROM ${loadable_copies}
    WHERE place_in_file = 1
    QUALIFY source_file = max(source_file) OVER (PARTITION BY trip_key)
)
SELECT if(f.trip_id IS NULL, 'inserted', 'updated') AS merge_action, f.trip_id AS stored_trip_id, c.*
FROM (SELECT * FROM latest EXCEPT SELECT * EXCLUDE (trip_id) FROM fact_trip) c
LEFT JOIN fact_trip f ON f.trip_key = c.trip_key
