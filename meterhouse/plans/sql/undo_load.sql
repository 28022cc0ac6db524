WITH offered AS (
    SELECT * EXCLUDE (place, place_in_file), rank() OVER (PARTITION BY trip_key ORDER BY source_file) AS turn
    FROM ${loadable_copies} ANTI JOIN fact_trip USING (trip_key)
    WHERE place_in_file = 1
    QUALIFY min(source_file) OVER (PARTITION BY trip_key) = 'yellow_tripdata_2025-03.csv' AND turn <= 2
)
SELECT
    if(turn = 2, 'replaced', 'deleted') AS undo_action, if(turn = 2, source_file, NULL) AS replacement_file,
    * EXCLUDE (source_file, turn)
FROM offered
QUALIFY turn = max(turn) OVER (PARTITION BY trip_key)
