-- Usable observations under the stores' city names. A replay repeats an earlier payload.
-- uses: document_readings
SELECT ingestion_id, coalesce(a.city_name, w.city_name) AS city_name, extraction_timestamp, readings.*,
       row_number() OVER (PARTITION BY w.city_name, extraction_timestamp, raw_json) > 1 AS replay
FROM weather_raw AS w
JOIN document_readings ON document = raw_json
LEFT JOIN city_aliases AS a ON a.alias_name = w.city_name
WHERE NOT rejected
