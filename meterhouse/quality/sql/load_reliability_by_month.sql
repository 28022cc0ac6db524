SELECT
    load_year, load_month, count(*) AS attempts,
    count(*) FILTER (load_status = 'SUCCESS') AS succeeded, count(*) FILTER (load_status = 'FAILED') AS failed,
    attempts - succeeded - failed AS unresolved, max(load_date) FILTER (load_status = 'SUCCESS') AS last_success,
    last(load_id ORDER BY load_date, load_id) AS latest_load_id,
    last(load_status ORDER BY load_date, load_id) AS latest_status
FROM ${load_history}
GROUP BY load_year, load_month
