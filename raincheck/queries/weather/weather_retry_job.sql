-- uses: document_readings
WITH tries AS (
    SELECT request_id, endpoint, attempt, reply,
           (reply.http_status = 200 AND json_valid(reply.body_text) AND regexp_matches(reply.body_text, '^\s*\{'))
               IS TRUE AS answered
    FROM (SELECT *, replies[attempt] AS reply FROM weather_calls, generate_series(1, 12) AS numbers(attempt))
),
states AS (
    SELECT request_id, endpoint,
           CAST(coalesce(min(attempt) FILTER (answered), 12) AS INTEGER) AS attempts,
           first(reply.replied_at ORDER BY attempt) FILTER (answered) AS answered_at,
           first(reply.body_text ORDER BY attempt) FILTER (answered) AS body_text
    FROM tries
    GROUP BY ALL
)
SELECT request_id, endpoint, (attempts + 2) // 3 AS runs, attempts,
       CASE WHEN body_text IS NULL THEN 'abandoned' WHEN attempts <= 3 THEN 'answered' ELSE 'recovered' END AS outcome,
       answered_at, body_text,
       (endpoint = 'city' AND NOT rejected AND length(name) <= 50 AND answered_at IS NOT NULL) IS TRUE AS staged
FROM states LEFT JOIN document_readings ON document = body_text
