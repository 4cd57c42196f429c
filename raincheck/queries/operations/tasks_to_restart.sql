SELECT dag_id, execution_date, task_id,
       last(status ORDER BY log_timestamp, log_id) AS last_status,
       max(log_timestamp) AS last_event_at,
       count(DISTINCT log_timestamp) FILTER (status = 'STARTED') AS attempts,
       last(error_message ORDER BY log_timestamp, log_id) FILTER (status = 'FAILED') AS last_error
FROM etl_log
WHERE status IN ('STARTED', 'SUCCESS', 'FAILED')
GROUP BY dag_id, execution_date, task_id
HAVING last_status <> 'SUCCESS'
