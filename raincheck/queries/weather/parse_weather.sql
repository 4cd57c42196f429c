-- uses: document_readings
SELECT ingestion_id, city_name, extraction_timestamp, readings.*, rejected
FROM weather_raw JOIN document_readings ON document = raw_json
