-- uses: fetch_forecast_slots, weather_daily
WITH latest AS (
    SELECT *, CAST(slot_time AS DATE) AS date
    FROM fetch_forecast_slots
    QUALIFY row_number() OVER (
        PARTITION BY city_name, slot_time ORDER BY issued_at DESC NULLS LAST, request_id DESC, slot_no DESC
    ) = 1
)
SELECT date, city_name,
       CAST(coalesce(sum(precipitation_mm), 0) AS DECIMAL(20, 2)) AS total_precipitation,
       count(slot_no) AS forecast_slots,
       avg_temperature, dominant_weather, measurements_count
FROM weather_daily LEFT JOIN latest USING (date, city_name)
GROUP BY ALL
