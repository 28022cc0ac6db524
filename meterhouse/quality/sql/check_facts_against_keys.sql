WITH in_key AS (
    SELECT * FROM (SELECT stored.trip_id AS trip_id, COLUMNS(* EXCLUDE (stored))::VARCHAR FROM ${values_in_keys})
    UNPIVOT INCLUDE NULLS (key_value FOR column_name IN (COLUMNS(* EXCLUDE (trip_id))))
), in_fact AS (
    SELECT * FROM (SELECT trip_id, COLUMNS(* EXCLUDE (trip_id))::VARCHAR FROM fact_trip)
    UNPIVOT INCLUDE NULLS (stored_value FOR column_name IN (COLUMNS(* EXCLUDE (trip_id))))
)
SELECT * FROM in_fact JOIN in_key USING (trip_id, column_name) WHERE stored_value IS DISTINCT FROM key_value
