-- Without load_id, load_date and error_message, whose values are not fixed.
WITH trip_stage AS ${stage_trip_files}, added AS (
    SELECT source_file, count(*) AS facts
    FROM (
        SELECT min(source_file) AS source_file
        FROM ${loadable_copies} ANTI JOIN fact_trip USING (trip_key)
        WHERE place_in_file = 1
        GROUP BY trip_key
    )
    GROUP BY source_file
)
SELECT
    TRY_CAST(regexp_extract(source_file, '^yellow_tripdata_(\d{4})-\d\d\.csv$', 1) AS INTEGER) AS load_year,
    TRY_CAST(regexp_extract(source_file, '^yellow_tripdata_\d{4}-(\d\d)\.csv$', 1) AS INTEGER) AS load_month,
    if(accepted, 'SUCCESS', 'FAILED') AS load_status,
    if(accepted, (SELECT count(*) FROM fact_trip) + sum(coalesce(facts, 0)) OVER (ORDER BY source_file), 0)::BIGINT
        AS rows_loaded,
    source_file AS source_file_name, coalesce(facts, 0) AS facts_added
FROM ${trip_file_report}
LEFT JOIN added USING (source_file)
