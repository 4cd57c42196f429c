-- Sums per store and month, with money and temperature in hundredths so that means round exactly.
-- uses: daily_sales_weather
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month, store_id, city_name, store_name,
       count(*) AS days,
       CAST(sum(total_sales) AS DECIMAL(30, 2)) AS sales,
       CAST(sum(total_transactions) AS BIGINT) AS receipts,
       (CAST(sum(avg_receipt) * 200 AS HUGEINT) + count(avg_receipt)) // (2 * count(avg_receipt)) AS receipt_cents,
       CAST(sum(unique_products_sold) AS BIGINT) AS goods,
       CAST(sum(avg_temperature_c) * 100 AS BIGINT) AS t, count(avg_temperature_c) AS tn,
       sum(precipitation_mm) AS millimetres,
       count(DISTINCT weather_condition) AS conditions
FROM daily_sales_weather
GROUP BY ALL
