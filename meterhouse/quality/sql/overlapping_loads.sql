WITH attempts AS (
    SELECT load_id, started_at, ended_at, outcome, coalesce(ended_at, last_heard + INTERVAL 24 HOUR) AS ran_until
    FROM ${stream_load_durations}
    JOIN (SELECT load_id, max(load_date) AS last_heard FROM load_events GROUP BY load_id) USING (load_id)
)
SELECT a.* EXCLUDE (ran_until), count(*) AS already_running
FROM attempts a
JOIN attempts b
    ON b.started_at <= a.started_at AND b.ran_until > a.started_at
    AND (b.started_at < a.started_at OR b.load_id < a.load_id)
GROUP BY ALL
