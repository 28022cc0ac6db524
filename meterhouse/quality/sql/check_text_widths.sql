WITH texts AS (
    SELECT 'trip_stage' AS table_name, column_name, content
    FROM (SELECT * EXCLUDE (source_file) FROM (SELECT raw.*, trip_key FROM ${typed_rows}))
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_location', column_name, content
    FROM dim_location UNPIVOT INCLUDE NULLS (content FOR column_name IN (borough, zone_name, service_zone))
    UNION ALL SELECT 'load_events', column_name, content
    FROM load_events UNPIVOT INCLUDE NULLS (content FOR column_name IN (load_status, source_file_name))
    UNION ALL SELECT 'dim_payment_type', 'payment_type_name', payment_type_name FROM dim_payment_type
    UNION ALL SELECT 'dim_rate_code', 'rate_code_name', rate_code_name FROM dim_rate_code
    UNION ALL SELECT 'fact_trip', 'trip_key', trip_key FROM fact_trip
), limited AS (
    SELECT *, CASE
        WHEN column_name IN ('trip_key', 'source_file_name') THEN 200 WHEN table_name LIKE 'dim%' THEN 100 ELSE 50
    END AS width_limit
    FROM texts
)
SELECT
    table_name, column_name, width_limit, count(*) FILTER (length(content) > width_limit) AS too_long_rows,
    max(length(content))::INTEGER AS max_length
FROM limited
GROUP BY table_name, column_name, width_limit
