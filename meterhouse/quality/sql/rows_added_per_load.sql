SELECT
    load_id, load_date, rows_loaded, lag(load_id) OVER in_time AS previous_load_id,
    rows_loaded - lag(rows_loaded, 1, 0) OVER in_time AS rows_added
FROM ${load_history}
WHERE load_status = 'SUCCESS'
WINDOW in_time AS (ORDER BY load_date, load_id)
