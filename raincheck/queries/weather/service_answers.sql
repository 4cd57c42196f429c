-- uses: service_attempts
SELECT request_id, endpoint, city_requested, lat, lon, cnt, requested_at,
       coalesce(min(attempt) FILTER (answered), 3) AS attempts,
       first(reply.replied_at ORDER BY attempt) FILTER (answered) AS replied_at,
       first(reply.body_text ORDER BY attempt) FILTER (answered) AS body
FROM service_attempts
GROUP BY ALL
