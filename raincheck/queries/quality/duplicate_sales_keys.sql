SELECT transaction_id, store_id, product_id,
       count(*) AS line_count,
       count(DISTINCT (quantity, unit_price, transaction_date)) AS version_count,
       count(DISTINCT imported_at) AS import_count,
       min(imported_at) AS first_imported_at,
       max(imported_at) AS last_imported_at
FROM receipt_lines
WHERE transaction_id IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
