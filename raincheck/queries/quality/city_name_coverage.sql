WITH reported AS (
    SELECT w.city_name AS reported_name, coalesce(a.city_name, w.city_name) AS city_name,
           a.alias_name IS NOT NULL AS aliased, count(*) AS payload_count
    FROM weather_raw AS w LEFT JOIN city_aliases AS a ON a.alias_name = w.city_name
    GROUP BY ALL
),
names AS (
    SELECT * FROM reported
    UNION ALL
    SELECT DISTINCT NULL, city_name, false, 0 FROM stores WHERE city_name NOT IN (SELECT city_name FROM reported)
)
SELECT *, (SELECT count(*) FROM stores WHERE stores.city_name = names.city_name) AS store_count FROM names
