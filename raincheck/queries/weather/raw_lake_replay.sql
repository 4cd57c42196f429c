-- uses: document_readings
WITH usable AS (
    SELECT name, raw_json, stamped_city, readings,
           TRY_CAST(stamped_time || if(regexp_matches(stamped_time[12:], '[Z+-]'), '', 'Z') AS TIMESTAMPTZ) AS stamp
    FROM weather_raw JOIN document_readings ON document = raw_json
    WHERE NOT rejected AND length(name) <= 50 AND stamp IS NOT NULL
)
SELECT name AS city_name, make_timestamp(epoch_us(stamp)) AS extraction_timestamp, stamped_city AS city_requested,
       readings.*,
       count(*) OVER (PARTITION BY name, stamp) AS copies
FROM usable
QUALIFY row_number() OVER (PARTITION BY name, stamp ORDER BY raw_json) = 1
