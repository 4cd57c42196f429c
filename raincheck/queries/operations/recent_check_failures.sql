-- uses: check_verdicts
WITH failed AS (SELECT * FROM check_verdicts WHERE verdict = 'failed')
SELECT this.measurement_id, this.dag_id, this.check_name, this.measured_at,
       count(*) AS recent_failures,
       count(DISTINCT other.check_name) AS distinct_checks
FROM failed AS this
JOIN failed AS other
  ON other.dag_id = this.dag_id
 AND other.measured_at BETWEEN this.measured_at - INTERVAL 600 SECOND AND this.measured_at
GROUP BY ALL
