-- uses: priced_lines
SELECT day AS sale_date,
       CASE
           WHEN day IS NULL THEN 'no_date'
           WHEN store_name IS NULL THEN 'unknown_store'
           WHEN is_active IS NOT TRUE THEN 'inactive_store'
           ELSE 'in_mart'
       END AS fate,
       count(*) AS line_count,
       CAST(coalesce(sum(staged_amount), 0) AS DECIMAL(30, 2)) AS raw_amount,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(30, 2)) AS clean_amount
FROM priced_lines LEFT JOIN stores USING (store_id)
GROUP BY ALL
