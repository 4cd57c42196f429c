SELECT CAST(extraction_timestamp AS DATE) AS extraction_date,
       count(*) AS rows_before,
       count(*) FILTER (extraction_timestamp >= TIMESTAMP '2026-03-22 00:00:00') AS rows_after
FROM weather_raw
GROUP BY ALL
