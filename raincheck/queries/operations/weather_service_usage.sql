-- uses: service_attempts, service_answers
SELECT CAST(a.requested_at AS DATE) AS request_date,
       count(DISTINCT request_id) AS requests,
       count(*) AS attempts,
       count(DISTINCT request_id) FILTER (body IS NULL) AS failed_requests,
       count(*) FILTER (reply.http_status = 429) AS throttled_attempts,
       CAST(
           coalesce(sum(if(reply.http_status = 429, coalesce(reply.retry_after_s, 60), attempt))
               FILTER (attempt < a.attempts), 0)
           AS BIGINT
       ) AS wait_seconds,
       count(*) > 1000 AS over_quota
FROM service_answers AS a JOIN service_attempts USING (request_id)
WHERE attempt <= a.attempts
GROUP BY 1
