SELECT dag_id,
       count(*) FILTER (recent) AS recent_events,
       max(log_timestamp) AS last_event_at,
       max(log_timestamp) FILTER (rows_affected > 0) AS last_data_at
FROM (SELECT *, log_timestamp > TIMESTAMP '2026-04-20 12:00:00' AS recent FROM etl_log)
WHERE log_timestamp <= TIMESTAMP '2026-04-21 12:00:00'
GROUP BY dag_id
HAVING count(*) FILTER (recent AND rows_affected > 0) = 0
