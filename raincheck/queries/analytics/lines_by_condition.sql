-- uses: priced_lines, weather_daily
SELECT s.city_name, dominant_weather AS weather_condition, product_id, product_name, category,
       coalesce(amount, 0) AS amount, greatest(quantity, 0) AS quantity
FROM priced_lines
JOIN stores AS s USING (store_id)
JOIN products USING (product_id)
JOIN weather_daily AS w ON w.city_name = s.city_name AND w.date = day
WHERE s.is_active AND dominant_weather IS NOT NULL
