-- uses: store_day_figures, store_day_sales
SELECT report_date, late.city_id, late.city_name, store_id, late.store_name,
       late.total_sales, late.total_transactions,
       if(early.store_id IS NULL, late.avg_receipt, early.avg_receipt) AS avg_receipt,
       coalesce(early.unique_products_sold, late.unique_products_sold) AS unique_products_sold,
       coalesce(early.top_category, late.top_category) AS top_category,
       early.store_id IS NOT NULL AS existed
FROM store_day_sales AS late
LEFT JOIN (SELECT * FROM store_day_figures WHERE NOT all_lines) AS early USING (report_date, store_id)
