SELECT
    load_id, min(e.load_date) FILTER (e.load_status = 'RUNNING') AS started_at, 'FAILED' AS load_status,
    0::BIGINT AS rows_loaded, max(latest) AS load_date, 'Abandoned: no event for more than 24 hours' AS error_message
FROM (SELECT *, max(load_date) OVER () AS latest FROM load_events) e
GROUP BY load_id
HAVING started_at IS NOT NULL
    AND count(*) FILTER (e.load_status IN ('SUCCESS', 'FAILED')) = 0
    AND max(e.load_date) < max(latest) - INTERVAL 24 HOURS
