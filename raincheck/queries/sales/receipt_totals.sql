-- uses: priced_lines
SELECT store_id, transaction_id, transaction_date,
       count(*) AS lines,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(30, 2)) AS receipt_total
FROM priced_lines
WHERE store_id IS NOT NULL AND transaction_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
