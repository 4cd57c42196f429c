-- uses: weather_daily
WITH known AS (
    SELECT city_name, date, CAST(avg_temperature * 100 AS BIGINT) AS t
    FROM weather_daily
    WHERE avg_temperature IS NOT NULL AND city_name IN (SELECT city_name FROM stores)
),
days AS (
    SELECT city_name, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM known
    GROUP BY city_name
),
weighted AS (
    SELECT d.city_name, d.date, d.date <> a.date AS interpolated,
           if(interpolated, a.t * (b.date - d.date) + b.t * (d.date - a.date), a.t) AS total,
           greatest(b.date - a.date, 1) AS n
    FROM days AS d
    ASOF JOIN known AS a ON a.city_name = d.city_name AND a.date <= d.date
    ASOF JOIN known AS b ON b.city_name = d.city_name AND b.date >= d.date
)
SELECT city_name, date,
       CAST(sign(total) * ((2 * abs(total) + n) // (2 * n)) * 0.01 AS DECIMAL(5, 2)) AS temperature,
       interpolated
FROM weighted
