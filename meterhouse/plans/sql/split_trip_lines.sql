-- Every captured line with its fields and its kind.
SELECT
    source_file, line_id, fields,
    CASE
        WHEN line_id = min(line_id) OVER (PARTITION BY source_file) OR fields = [''] THEN 'skipped'
        WHEN len(fields) < 20 THEN 'short'
        WHEN len(fields) > 20 THEN 'long'
        WHEN list_max([length(field) FOR field IN fields]) > 50 THEN 'wide'
        ELSE 'sound'
    END AS kind
FROM (SELECT *, string_split(regexp_replace(line_text, '\r$', ''), ',') AS fields FROM trip_file_lines)
