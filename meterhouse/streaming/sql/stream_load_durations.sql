SELECT *, date_diff('microsecond', started_at, ended_at) // 1000000 AS duration_seconds
FROM (
    SELECT
        load_id,
        min(load_date) FILTER (load_status = 'RUNNING') AS started_at,
        max(load_date) FILTER (load_status <> 'RUNNING') AS ended_at,
        first(load_status ORDER BY load_status = 'RUNNING', load_date DESC, load_status) AS outcome
    FROM load_events
    WHERE load_status IN ('RUNNING', 'SUCCESS', 'FAILED')
    GROUP BY load_id
)
