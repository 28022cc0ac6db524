WITH zone_edition_lines AS (SELECT *, NULL AS edition_date FROM zone_file_lines)
SELECT * EXCLUDE (edition_date) FROM ${accepted_zone_editions}
