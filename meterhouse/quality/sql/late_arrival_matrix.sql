SELECT
    *,
    sum(first_seen_trips) OVER (PARTITION BY pickup_month ORDER BY source_file)
        / sum(first_seen_trips) OVER (PARTITION BY pickup_month) AS completeness
FROM (
    SELECT
        source_file, strftime(pickup_datetime, '%Y%m')::INTEGER AS pickup_month, count(*) AS clean_rows,
        count(DISTINCT trip_key) FILTER (source_file = first_file) AS first_seen_trips
    FROM (SELECT *, min(source_file) OVER (PARTITION BY trip_key) AS first_file FROM ${clean_rows_by_file})
    GROUP BY ALL
)
