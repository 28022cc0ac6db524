-- Without load_date and error_message, whose values are not fixed.
WITH months AS (
    SELECT n, printf('yellow_tripdata_2025-%02d.csv', n) AS source_file FROM range(1, 12) t(n)
), trip_stage AS (
    SELECT * FROM ${stage_trip_files} SEMI JOIN months USING (source_file)
), added AS (
    SELECT source_file, count(*) AS facts
    FROM (SELECT min(source_file) AS source_file FROM ${loadable_copies} WHERE place_in_file = 1 GROUP BY trip_key)
    GROUP BY source_file
)
SELECT
    n AS load_id, 2025 AS load_year, n::INTEGER AS load_month, if(accepted, 'SUCCESS', 'FAILED') AS load_status,
    if(accepted, sum(coalesce(facts, 0)) OVER (ORDER BY n), 0)::BIGINT AS rows_loaded,
    source_file AS source_file_name, coalesce(facts, 0) AS facts_added
FROM months
LEFT JOIN ${trip_file_report} USING (source_file)
LEFT JOIN added USING (source_file)
