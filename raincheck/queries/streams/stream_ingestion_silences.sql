SELECT dag_id, log_timestamp AS silent_since, log_timestamp + INTERVAL 25 HOUR AS alert_at,
       lead(log_timestamp) OVER (PARTITION BY dag_id ORDER BY log_timestamp) AS resumed_at
FROM (
    SELECT DISTINCT dag_id, log_timestamp
    FROM etl_log
    WHERE rows_affected > 0 AND log_timestamp <= TIMESTAMP '2026-04-21 12:00:00'
)
QUALIFY coalesce(resumed_at, TIMESTAMP '2026-04-21 12:00:00') > alert_at
