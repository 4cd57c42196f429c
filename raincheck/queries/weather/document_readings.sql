-- What each distinct current-weather document says, whether it was staged or fetched.
WITH fields AS (
    SELECT document,
           if(json_valid(document), document, '{}') AS safe,
           safe ->> '$.main.temp' AS celsius,
           safe ->> '$.main.humidity' AS humidity,
           safe ->> '$.main.pressure' AS pressure,
           safe ->> '$.weather[0].main' AS sky,
           safe ->> '$.weather[0].description' AS sky_text,
           safe ->> '$.wind.speed' AS wind,
           (
               NOT json_valid(document)
               OR (celsius IS NOT NULL AND TRY_CAST(celsius AS DECIMAL(5, 2)) IS NULL)
               OR (wind IS NOT NULL AND TRY_CAST(wind AS DECIMAL(5, 2)) IS NULL)
               OR NOT regexp_full_match(humidity, '-?[0-9]+')
               OR (humidity IS NOT NULL AND TRY_CAST(humidity AS INTEGER) IS NULL)
               OR NOT regexp_full_match(pressure, '-?[0-9]+')
               OR (pressure IS NOT NULL AND TRY_CAST(pressure AS INTEGER) IS NULL)
               OR length(sky) > 50 OR length(sky_text) > 100
           ) IS TRUE AS rejected
    FROM (
        SELECT raw_json AS document FROM weather_raw
        UNION
        SELECT body FROM (SELECT unnest(replies).body_text AS body FROM weather_calls WHERE endpoint <> 'forecast')
        WHERE body IS NOT NULL
    )
)
SELECT document,
       safe ->> '$.name' AS name,
       safe ->> '$._metadata.extraction_timestamp' AS stamped_time,
       safe ->> '$._metadata.city_requested' AS stamped_city,
       rejected,
       {
           'extracted_temperature': CAST(if(rejected, NULL, celsius) AS DECIMAL(5, 2)),
           'extracted_humidity': CAST(if(rejected, NULL, humidity) AS INTEGER),
           'extracted_pressure': CAST(if(rejected, NULL, pressure) AS INTEGER),
           'weather_main': if(rejected, NULL, sky),
           'weather_description': if(rejected, NULL, sky_text),
           'wind_speed': CAST(if(rejected, NULL, wind) AS DECIMAL(5, 2))
       } AS readings
FROM fields
