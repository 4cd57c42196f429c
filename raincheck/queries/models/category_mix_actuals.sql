-- Every column of the category mix forecast but the prediction.
-- uses: priced_lines, weather_daily
WITH lines AS (
    SELECT s.city_name, day, category
    FROM priced_lines
    JOIN stores AS s USING (store_id)
    JOIN products USING (product_id)
    JOIN weather_daily AS w ON w.city_name = s.city_name AND w.date = day
    WHERE avg_temperature IS NOT NULL
),
usual AS (
    SELECT category, count(*) / sum(count(*)) OVER () AS share
    FROM lines
    WHERE day < DATE '2026-04-01'
    GROUP BY category
),
scored AS (
    SELECT *, unnest((SELECT list(DISTINCT category) FROM products)) AS category
    FROM (SELECT city_name, day, count(*) AS day_lines FROM lines GROUP BY ALL)
    WHERE day BETWEEN DATE '2026-04-01' AND DATE '2026-04-20'
)
SELECT city_name, day AS report_date, category, coalesce(n, 0) AS actual_lines, day_lines,
       coalesce(share, 0) AS baseline_share
FROM scored
LEFT JOIN (SELECT city_name, day, category, count(*) AS n FROM lines GROUP BY ALL) USING (city_name, day, category)
LEFT JOIN usual USING (category)
