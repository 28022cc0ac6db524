SELECT
    source_file, count(*) FILTER (kind <> 'skipped') AS data_lines, count(*) FILTER (kind = 'short') AS short_lines,
    count(*) FILTER (kind = 'long') AS long_lines, count(*) FILTER (kind = 'wide') AS wide_lines,
    min(line_id) FILTER (kind IN ('short', 'long', 'wide')) AS first_bad_line_id,
    short_lines + long_lines + wide_lines <= 10 AS accepted
FROM ${split_trip_lines}
GROUP BY source_file
