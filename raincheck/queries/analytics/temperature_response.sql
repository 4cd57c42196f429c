-- uses: active_store_days, weather_daily
SELECT store_id, CAST(report_date - date AS INTEGER) AS lag_days, count(*) AS pair_count,
       if(count(DISTINCT avg_temperature) > 1, regr_slope(total_sales, avg_temperature), NULL) AS sales_per_degree,
       if(count(DISTINCT avg_temperature) > 1, regr_intercept(total_sales, avg_temperature), NULL) AS sales_at_zero,
       if(count(DISTINCT avg_temperature) > 1 AND count(DISTINCT total_sales) > 1,
          corr(total_sales, avg_temperature), NULL) AS correlation
FROM active_store_days JOIN weather_daily USING (city_name)
WHERE report_date - date BETWEEN 0 AND 3 AND avg_temperature IS NOT NULL
GROUP BY 1, 2
HAVING count(*) >= 5
