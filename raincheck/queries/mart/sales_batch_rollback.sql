-- uses: priced_lines, active_store_days
WITH bad AS (SELECT batch_id FROM receipt_lines WHERE CAST(imported_at AS DATE) = DATE '2026-04-15'),
marked AS (
    SELECT *, day AS report_date, (batch_id IN (SELECT batch_id FROM bad)) IS TRUE AS withdrawn
    FROM priced_lines
),
lost AS (SELECT report_date, store_id, count(*) AS withdrawn_lines FROM marked WHERE withdrawn GROUP BY ALL),
remaining AS (
    SELECT *, coalesce(sum(amount) OVER (PARTITION BY report_date, store_id, category), 0) AS category_amount
    FROM marked LEFT JOIN products USING (product_id)
    WHERE NOT withdrawn
),
restated AS (
    SELECT report_date, store_id,
           coalesce(sum(amount), 0) AS takings,
           (CAST(sum(amount) * 200 AS HUGEINT) + count(amount)) // (2 * count(amount)) AS mean_cents,
           count(DISTINCT transaction_id) AS total_transactions,
           count(DISTINCT product_id) AS unique_products_sold,
           first(category ORDER BY category_amount DESC, category) FILTER (category IS NOT NULL) AS best
    FROM remaining
    GROUP BY ALL
)
SELECT report_date, store_id, if(takings IS NULL, 'deleted', 'restated') AS action, withdrawn_lines,
       active_store_days.total_sales AS sales_before,
       CAST(takings AS DECIMAL(30, 2)) AS total_sales,
       total_transactions,
       CAST(CAST(mean_cents AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(20, 2)) AS avg_receipt,
       unique_products_sold,
       if(takings IS NULL, NULL, coalesce(best, 'Не определено')) AS top_category
FROM lost JOIN active_store_days USING (report_date, store_id) LEFT JOIN restated USING (report_date, store_id)
