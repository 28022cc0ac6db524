-- Without load_date and error_message, whose values are not fixed.
WITH trip_stage AS (
    SELECT * FROM ${stage_trip_files} WHERE source_file = 'yellow_tripdata_2025-03.csv'
), outcome AS (
    SELECT
        'yellow_tripdata_2025-03.csv' IN (SELECT source_file FROM ${trip_file_report} WHERE accepted) AS accepted,
        (SELECT count(*) FROM ${extend_fact_table}) AS facts,
        (SELECT count(*) FROM ${extend_datetime_dimension}) AS new_minutes,
        unnest([1, 2]) AS attempt
)
SELECT
    (SELECT coalesce(max(load_id), 0) FROM load_events) + attempt AS load_id, 2025 AS load_year, 3 AS load_month,
    if(accepted, 'SUCCESS', 'FAILED') AS load_status,
    if(accepted, (SELECT count(*) FROM fact_trip) + facts, 0) AS rows_loaded,
    'yellow_tripdata_2025-03.csv' AS source_file_name,
    if(attempt = 1, facts, 0) AS facts_added, if(attempt = 1, new_minutes, 0) AS minutes_added
FROM outcome
