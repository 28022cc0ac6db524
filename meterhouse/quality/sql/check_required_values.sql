SELECT
    column_name, total_rows, total_rows - filled AS null_rows,
    column_name IN ('trip_id', 'trip_key') AS is_required, NOT (is_required AND null_rows > 0) AS passed
FROM (
    UNPIVOT (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM fact_trip)
    ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE filled
)
