-- uses: priced_lines, daily_sales_weather
WITH touched AS (
    SELECT day FROM priced_lines WHERE imported_at >= TIMESTAMP '2026-04-14 12:00:00'
    UNION
    SELECT CAST(extraction_timestamp AS DATE) FROM weather_raw WHERE ingested_at >= TIMESTAMP '2026-04-14 12:00:00'
),
first_seen AS (SELECT day AS report_date, store_id, min(imported_at) AS since FROM priced_lines GROUP BY ALL)
SELECT m.*,
       if(since < TIMESTAMP '2026-04-14 12:00:00', TIMESTAMP '2026-04-14 12:00:00', TIMESTAMP '2026-04-21 12:00:00')
           AS etl_created_at,
       if(report_date IN (SELECT day FROM touched), TIMESTAMP '2026-04-21 12:00:00', TIMESTAMP '2026-04-14 12:00:00')
           AS etl_updated_at
FROM daily_sales_weather AS m JOIN first_seen USING (report_date, store_id)
