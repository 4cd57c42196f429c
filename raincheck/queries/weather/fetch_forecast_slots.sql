-- uses: service_answers
WITH lists AS (
    SELECT *, json_extract(body, '$.list[*]')[1:least(coalesce(cnt, 5), 40)] AS wanted
    FROM service_answers
    WHERE endpoint = 'forecast' AND coalesce(cnt, 5) > 0
),
slots AS (SELECT *, unnest(wanted) AS slot, generate_subscripts(wanted, 1) AS position FROM lists)
SELECT request_id, CAST(position AS INTEGER) AS slot_no, city_requested AS city_name, replied_at AS issued_at,
       TRY(make_timestamp(CAST(slot ->> '$.dt' AS BIGINT) * 1000000)) AS slot_time,
       TRY_CAST(slot ->> '$.main.temp' AS DECIMAL(5, 2)) AS temperature,
       TRY_CAST(regexp_extract(slot ->> '$.main.humidity', '^-?[0-9]+$') AS INTEGER) AS humidity,
       TRY_CAST(regexp_extract(slot ->> '$.main.pressure', '^-?[0-9]+$') AS INTEGER) AS pressure,
       slot ->> '$.weather[0].main' AS weather_main,
       TRY_CAST(slot ->> '$.wind.speed' AS DECIMAL(5, 2)) AS wind_speed,
       TRY_CAST(
           coalesce(TRY_CAST(slot ->> '$.rain.3h' AS DECIMAL(10, 2)), 0)
           + coalesce(TRY_CAST(slot ->> '$.snow.3h' AS DECIMAL(10, 2)), 0)
           AS DECIMAL(10, 2)
       ) AS precipitation_mm
FROM slots
