-- uses: priced_lines
SELECT store_id, city_name, day AS report_date, CAST(coalesce(sum(amount), 0) AS DECIMAL(30, 2)) AS total_sales
FROM priced_lines JOIN stores USING (store_id)
WHERE is_active AND day IS NOT NULL
GROUP BY ALL
