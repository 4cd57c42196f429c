-- uses: daily_sales_weather
WITH centred AS (
    SELECT *, median(CAST(total_sales AS DECIMAL(34, 4))) OVER (PARTITION BY store_id) AS middle
    FROM daily_sales_weather
    QUALIFY count(*) OVER (PARTITION BY store_id) >= 14
),
scaled AS (SELECT *, median(abs(total_sales - middle)) OVER (PARTITION BY store_id) AS spread FROM centred)
SELECT store_id, report_date, total_sales,
       CAST(middle AS DOUBLE) AS median_sales,
       CAST(total_sales - middle AS DOUBLE) / CAST(spread AS DOUBLE) AS deviation,
       avg_temperature_c, weather_condition
FROM scaled
WHERE spread > 0 AND abs(total_sales - middle) > 5 * spread
