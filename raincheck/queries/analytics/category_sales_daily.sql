-- uses: priced_lines
SELECT day AS report_date, store_id, category,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(30, 2)) AS category_sales,
       CAST(row_number() OVER (PARTITION BY day, store_id ORDER BY category_sales DESC, category) AS INTEGER)
           AS category_rank,
       CAST(category_sales AS DOUBLE) / nullif(sum(category_sales) OVER (PARTITION BY day, store_id), 0) AS sales_share
FROM priced_lines JOIN products USING (product_id)
WHERE day IS NOT NULL AND store_id IS NOT NULL
GROUP BY day, store_id, category
