WITH tested AS (
    SELECT *,
           lower(coalesce(comparison_operator, 'eq')) AS op,
           actual_value - CAST(expected_value AS DECIMAL(20, 2)) AS excess,
           CASE op
               WHEN 'eq' THEN abs(excess) <= coalesce(tolerance, 0)
               WHEN 'lt' THEN excess < 0
               WHEN 'gt' THEN excess > 0
               WHEN 'lte' THEN excess <= 0
               WHEN 'gte' THEN excess >= 0
               WHEN 'between' THEN excess >= 0 AND actual_value <= expected_upper
           END AS met
    FROM check_measurements
)
SELECT measurement_id, dag_id, check_name, measured_at,
       CASE
           WHEN actual_value IS NULL THEN 'failed'
           WHEN op NOT IN ('eq', 'lt', 'gt', 'lte', 'gte', 'between') THEN 'error'
           WHEN op = 'between' AND (expected_value IS NULL OR expected_upper IS NULL) THEN 'error'
           ELSE if(met, 'passed', 'failed')
       END AS verdict,
       verdict = 'error' OR (verdict = 'failed' AND fail_on_error IS NOT FALSE) AS stops_run
FROM tested
