-- uses: daily_sales_weather
SELECT report_date, city_name, store_name, total_sales, total_transactions, avg_receipt, avg_temperature_c,
       weather_condition
FROM daily_sales_weather
WHERE report_date = DATE '2026-04-20'
