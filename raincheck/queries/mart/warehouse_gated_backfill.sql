-- uses: priced_lines
SELECT day AS report_date,
       count(*) AS line_count,
       count(*) FILTER (store_id IS NULL) AS null_store_ids,
       count(*) FILTER (transaction_date > TIMESTAMP '2026-04-21 13:00:00') AS future_transactions,
       null_store_ids + future_transactions = 0 AS published,
       if(published, count(DISTINCT store_id) FILTER (is_active), 0) AS mart_rows,
       CAST(if(published, coalesce(sum(amount) FILTER (is_active), 0), 0) AS DECIMAL(30, 2)) AS total_sales
FROM priced_lines LEFT JOIN stores USING (store_id)
WHERE day IS NOT NULL
GROUP BY day
