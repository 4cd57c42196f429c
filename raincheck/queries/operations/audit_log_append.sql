SELECT log_id, dag_id, task_id, execution_date, status, rows_affected, error_message, log_timestamp
FROM etl_log
WHERE status IN ('STARTED', 'SUCCESS', 'FAILED', 'WARNING') AND length(dag_id) <= 100 AND length(task_id) <= 100
