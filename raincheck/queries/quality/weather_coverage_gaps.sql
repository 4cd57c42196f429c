WITH covered AS (
    SELECT DISTINCT coalesce(a.city_name, w.city_name) AS city_name, date_trunc('hour', extraction_timestamp) AS hour
    FROM weather_raw AS w LEFT JOIN city_aliases AS a ON a.alias_name = w.city_name
)
SELECT city_name,
       lag(hour) OVER (PARTITION BY city_name ORDER BY hour) + INTERVAL 1 HOUR AS gap_start,
       hour AS gap_end,
       date_diff('hour', gap_start, gap_end) AS missing_hours
FROM covered
QUALIFY missing_hours >= 6
