WITH attempts AS (
    SELECT
        *,
        max(load_date) FILTER (load_status = 'SUCCESS') OVER (PARTITION BY load_year, load_month) AS last_success,
        regexp_replace(error_message, '"[^"]*"?', '<text>', 'g')
            .regexp_replace('\S+\.csv', '<file>', 'g')
            .regexp_replace('\d+', '<n>', 'g')
            .regexp_extract_all('\S[^\r\n]*') AS lines
    FROM ${load_history}
)
SELECT
    array_to_string([line FOR line, place IN lines IF list_position(lines, line) = place], ' ') AS cause,
    count(*) AS failures, count(*) FILTER ((last_success > load_date) IS NOT TRUE) AS still_open,
    min(load_date) AS first_seen, max(load_date) AS last_seen
FROM attempts
WHERE load_status = 'FAILED'
GROUP BY ALL
