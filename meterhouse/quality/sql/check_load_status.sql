SELECT load_id, load_status, count(*) AS event_count, max(load_date) AS last_seen
FROM load_events
WHERE load_status NOT IN ('RUNNING', 'SUCCESS', 'FAILED')
GROUP BY ALL
