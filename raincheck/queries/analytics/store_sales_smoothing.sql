-- uses: active_store_days
WITH levels AS (
    SELECT *,
           list_reduce(
               list(CAST(total_sales AS DOUBLE)) OVER (PARTITION BY store_id ORDER BY report_date),
               lambda level, sales: 0.3 * sales + 0.7 * level
           ) AS smoothed_sales
    FROM active_store_days
)
SELECT store_id, report_date, total_sales,
       lag(smoothed_sales) OVER (PARTITION BY store_id ORDER BY report_date) AS expected_sales,
       smoothed_sales
FROM levels
