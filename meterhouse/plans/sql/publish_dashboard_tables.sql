WITH all_facts AS (
    SELECT * EXCLUDE (trip_id) FROM fact_trip UNION ALL SELECT * FROM ${extend_fact_table}
), all_minutes AS (
    SELECT * FROM dim_datetime UNION ALL SELECT * FROM ${extend_datetime_dimension}
), published AS (
    SELECT 1 AS publication, * FROM ${refresh_trip_summary}
    UNION ALL (
        WITH fact_trip AS (FROM all_facts), dim_datetime AS (FROM all_minutes) SELECT 2, * FROM ${refresh_trip_summary}
    )
)
SELECT
    publication, table_name, read_by, year, month,
    sum(total_trips)::BIGINT AS trips, sum(total_revenue)::DECIMAL(20, 2) AS revenue
FROM published, (VALUES ('fact_trip_summary'), ('trip_star_view')) t(table_name), (VALUES ('name'), ('path')) r(read_by)
GROUP BY ALL
