-- uses: daily_sales_weather
SELECT weather_condition,
       CAST(floor(avg_temperature_c / 5) * 5 AS INTEGER) AS band_start,
       count(*) AS store_days,
       count(DISTINCT store_id) AS store_count,
       CAST(
           CAST((CAST(sum(total_sales) * 200 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(30, 0)) * 0.01
           AS DECIMAL(30, 2)
       ) AS avg_sales,
       sum(total_sales) / nullif(sum(store_mean), 0) AS sales_index
FROM (
    SELECT *, avg(total_sales) OVER (PARTITION BY store_id) AS store_mean
    FROM daily_sales_weather
    WHERE avg_temperature_c IS NOT NULL
)
GROUP BY 1, 2
