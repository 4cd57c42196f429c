-- uses: document_readings
SELECT DISTINCT city_name, extraction_timestamp, raw_json, readings.*
FROM weather_raw JOIN document_readings ON document = raw_json
WHERE NOT rejected
