WITH failed AS (SELECT * FROM etl_log WHERE status = 'FAILED')
SELECT this.log_id, this.dag_id, this.task_id, this.log_timestamp,
       count(*) FILTER (other.task_id = this.task_id) AS task_failures,
       count(*) AS flow_failures,
       count(DISTINCT other.execution_date) AS failed_runs
FROM failed AS this
JOIN failed AS other
  ON other.dag_id = this.dag_id
 AND other.log_timestamp BETWEEN this.log_timestamp - INTERVAL 300 SECOND AND this.log_timestamp
GROUP BY ALL
