-- uses: city_observations, fetch_forecast_slots
WITH hours AS (
    SELECT city_name, date_trunc('hour', extraction_timestamp) AS hour, avg(extracted_temperature) AS observed
    FROM city_observations
    GROUP BY ALL
)
SELECT s.city_name,
       CAST((epoch_us(slot_time) - epoch_us(issued_at)) // 86400000000 AS INTEGER) AS lead_days,
       count(*) AS slot_count,
       avg(temperature - observed) AS mean_error,
       avg(abs(temperature - observed)) AS mean_abs_error
FROM fetch_forecast_slots AS s
JOIN hours AS h ON h.city_name = s.city_name AND hour = date_trunc('hour', slot_time)
WHERE temperature IS NOT NULL AND observed IS NOT NULL AND slot_time >= issued_at
GROUP BY ALL
