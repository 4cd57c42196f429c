-- uses: service_answers, document_readings
SELECT request_id, lat, lon, attempts,
       CASE WHEN body IS NULL THEN 'failed' WHEN rejected THEN 'rejected' ELSE 'fetched' END AS outcome,
       name AS place_name,
       readings.*
FROM service_answers LEFT JOIN document_readings ON document = body
WHERE endpoint = 'coords'
