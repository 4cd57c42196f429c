-- The three attempts that each request may make, and whether each was an answer.
SELECT *,
       (reply.http_status = 200 AND json_valid(reply.body_text) AND regexp_matches(reply.body_text, '^\s*\{')) IS TRUE
           AS answered
FROM (
    SELECT * EXCLUDE (replies), unnest([1, 2, 3]) AS attempt, unnest([replies[1], replies[2], replies[3]]) AS reply
    FROM weather_calls
)
