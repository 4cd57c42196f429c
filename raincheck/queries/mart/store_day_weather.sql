-- The mart's columns for all stores, active or not.
-- uses: store_day_sales, weather_daily
SELECT s.*,
       avg_temperature AS avg_temperature_c, min_temperature AS min_temperature_c,
       max_temperature AS max_temperature_c, avg_humidity,
       total_precipitation AS precipitation_mm, dominant_weather AS weather_condition,
       w.date IS NOT NULL AS has_weather
FROM store_day_sales AS s
LEFT JOIN weather_daily AS w ON w.date = s.report_date AND w.city_name = s.city_name
