-- uses: service_answers, document_readings
SELECT request_id, city_requested, CAST(requested_at AS DATE) AS logical_date, attempts,
       CASE
           WHEN body IS NULL THEN 'failed'
           WHEN NOT rejected AND length(name) <= 50 AND replied_at IS NOT NULL THEN 'staged'
           ELSE 'rejected'
       END AS outcome,
       name AS city_name,
       replied_at AS extraction_timestamp,
       strftime(replied_at, 'weather/year=%Y/month=%m/day=%d/hour=%H') AS lake_folder
FROM service_answers LEFT JOIN document_readings ON document = body
WHERE endpoint = 'city'
