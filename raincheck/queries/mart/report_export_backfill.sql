-- uses: daily_sales_weather, reporting_days
WITH days AS (
    SELECT coalesce(report_date, day) AS day, count(store_id) AS n, coalesce(sum(total_sales), 0) AS sales
    FROM daily_sales_weather FULL JOIN reporting_days ON day = report_date
    GROUP BY 1
)
SELECT day AS report_date,
       if(n > 0, 'success', 'no_data') AS status,
       if(n > 0, strftime(day, 'daily_reports/year=%Y/month=%m/day=%d'), NULL) AS report_folder,
       n AS row_count,
       CAST(sales AS DECIMAL(30, 2)) AS total_sales
FROM days
