-- uses: priced_lines
SELECT CASE grouping(month, city_name, store_type)
           WHEN 0 THEN 'store_type' WHEN 1 THEN 'city' WHEN 3 THEN 'month' ELSE 'all'
       END AS grain,
       month, city_name, store_type,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(30, 2)) AS total_sales,
       count(DISTINCT (store_id, transaction_id)) FILTER (transaction_id IS NOT NULL) AS total_transactions,
       count(DISTINCT store_id) AS store_count
FROM (SELECT *, CAST(date_trunc('month', day) AS DATE) AS month FROM priced_lines) JOIN stores USING (store_id)
WHERE is_active AND day IS NOT NULL
GROUP BY ROLLUP (month, city_name, store_type)
HAVING count(*) > 0
