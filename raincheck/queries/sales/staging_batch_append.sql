-- uses: sales_csv_import
SELECT batch_id,
       count(*) AS line_count,
       count(DISTINCT source_file) AS file_count,
       min(transaction_date) AS first_sale,
       max(transaction_date) AS last_sale,
       CAST(coalesce(sum(quantity * CAST(unit_price AS DECIMAL(20, 2))), 0) AS DECIMAL(30, 2)) AS raw_amount
FROM (SELECT * FROM receipt_lines UNION ALL BY NAME SELECT * FROM sales_csv_import WHERE accepted)
GROUP BY ALL
