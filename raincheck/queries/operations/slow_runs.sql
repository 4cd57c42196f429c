SELECT dag_id, execution_date,
       min(log_timestamp) AS started_at,
       max(log_timestamp) AS ended_at,
       date_diff('microsecond', started_at, ended_at) / 1000000 AS duration_seconds,
       count(DISTINCT task_id) AS task_count
FROM etl_log
GROUP BY dag_id, execution_date
HAVING duration_seconds > 3600
