-- The daily rollup, once with replays counted and once without. Means are rounded in integers.
-- uses: city_observations
WITH counted AS (
    SELECT *, CAST(extraction_timestamp AS DATE) AS date,
           count(weather_main) OVER (PARTITION BY with_replays, date, city_name, weather_main) AS votes
    FROM (SELECT *, unnest([true, false]) AS with_replays FROM city_observations)
    WHERE with_replays OR NOT replay
),
sums AS (
    SELECT with_replays, date, city_name,
           CAST(sum(extracted_temperature) * 100 AS HUGEINT) AS t, count(extracted_temperature) AS tn,
           sum(extracted_humidity) AS h, count(extracted_humidity) AS hn,
           sum(extracted_pressure) AS p, count(extracted_pressure) AS pn,
           min(extracted_temperature) AS coldest, max(extracted_temperature) AS warmest,
           first(weather_main ORDER BY votes DESC, weather_main) AS commonest,
           count(*) AS n
    FROM counted
    GROUP BY ALL
)
SELECT with_replays, date, city_name,
       CAST(CAST(sign(t) * ((2 * abs(t) + tn) // (2 * tn)) AS BIGINT) * 0.01 AS DECIMAL(5, 2)) AS avg_temperature,
       coldest AS min_temperature,
       warmest AS max_temperature,
       CAST(sign(h) * ((2 * abs(h) + hn) // (2 * hn)) AS INTEGER) AS avg_humidity,
       CAST(sign(p) * ((2 * abs(p) + pn) // (2 * pn)) AS INTEGER) AS avg_pressure,
       CAST(0 AS DECIMAL(6, 2)) AS total_precipitation,
       commonest AS dominant_weather,
       n AS measurements_count
FROM sums
