WITH lines AS (
    SELECT edition_date, regexp_replace(line_text, '\r$', '') AS line
    FROM zone_edition_lines
    QUALIFY line_id > min(line_id) OVER (PARTITION BY edition_date)
), split AS (
    SELECT edition_date, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS f, count(*) OVER (PARTITION BY edition_date) AS data_lines
    FROM lines
    WHERE line <> ''
), zones AS (
    SELECT
        edition_date, TRY_CAST(f[1] AS BIGINT) AS location_id, f[2] AS borough, f[3] AS zone_name,
        f[4] AS service_zone, data_lines
    FROM split
    WHERE len(f) = 4 AND regexp_full_match(f[1], ' *[+-]?\d+ *') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
        AND greatest(0, length(f[2]), length(f[3]), length(f[4])) <= 100
)
SELECT * EXCLUDE (data_lines) FROM zones
WINDOW edition AS (PARTITION BY edition_date)
QUALIFY count(*) OVER edition = count(DISTINCT location_id) OVER edition AND data_lines - count(*) OVER edition <= 10
