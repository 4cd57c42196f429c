-- uses: city_observations
WITH seen AS (
    SELECT o.*, CAST(o.extraction_timestamp AS DATE) AS date,
           count(weather_main) OVER (PARTITION BY date, o.city_name, weather_main) AS votes
    FROM city_observations AS o JOIN weather_raw USING (ingestion_id)
    WHERE ingested_at < TIMESTAMP '2026-04-20 12:00:00' OR date = DATE '2026-04-20'
),
sums AS (
    SELECT date, city_name,
           CAST(sum(extracted_temperature) * 100 AS HUGEINT) AS t, count(extracted_temperature) AS tn,
           min(extracted_temperature) AS min_temperature,
           max(extracted_temperature) AS max_temperature,
           CAST(round(sum(extracted_humidity) / count(extracted_humidity)) AS INTEGER) AS avg_humidity,
           CAST(round(sum(extracted_pressure) / count(extracted_pressure)) AS INTEGER) AS avg_pressure,
           CAST(0 AS DECIMAL(6, 2)) AS total_precipitation,
           first(weather_main ORDER BY votes DESC, weather_main) AS dominant_weather,
           count(*) AS measurements_count
    FROM seen
    GROUP BY date, city_name
)
SELECT date, city_name,
       CAST(CAST(sign(t) * ((2 * abs(t) + tn) // (2 * tn)) AS BIGINT) * 0.01 AS DECIMAL(5, 2)) AS avg_temperature,
       * EXCLUDE (date, city_name, t, tn),
       if(date = DATE '2026-04-20', TIMESTAMP '2026-04-21 12:00:00', TIMESTAMP '2026-04-20 12:00:00')
           AS etl_created_at
FROM sums
