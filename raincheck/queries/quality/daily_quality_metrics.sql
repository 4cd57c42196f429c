-- uses: line_faults, reporting_days
SELECT day AS sale_date,
       count(imported_at) AS line_count,
       count(*) FILTER (staged_amount < 0) AS negative_amounts_count,
       count(imported_at) - count(store_id) AS null_store_ids,
       count(*) FILTER (in_future) AS future_transactions,
       count(*) FILTER (store_unknown) AS orphaned_store_records,
       count(*) FILTER (product_unknown) AS orphaned_product_records,
       count(*) FILTER (quantity > 1000) AS suspicious_quantities,
       count(*) FILTER (staged_amount > 50000) AS suspicious_receipts,
       line_count > 0 AS has_data
FROM line_faults FULL JOIN reporting_days USING (day)
GROUP BY day
