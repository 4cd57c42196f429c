SELECT dag_id,
       time_bucket(INTERVAL 30 SECOND, log_timestamp) - steps_back * INTERVAL 30 SECOND AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS failure_count,
       max(log_timestamp) AS last_failure_at
FROM (SELECT *, unnest(range(10)) AS steps_back FROM etl_log WHERE status = 'FAILED')
GROUP BY 1, 2
