-- uses: store_day_weather
SELECT report_date, store_id, city_name, total_sales, avg_temperature_c, min_temperature_c, max_temperature_c,
       avg_humidity, precipitation_mm, weather_condition, has_weather AS patched
FROM store_day_weather
