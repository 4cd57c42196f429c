-- uses: receipt_totals
SELECT store_id, isodow(transaction_date) > 5 AS is_weekend, CAST(hour(transaction_date) AS INTEGER) AS hour_of_day,
       count(*) AS receipt_count,
       CAST(sum(lines) AS BIGINT) AS line_count,
       CAST(sum(receipt_total) AS DECIMAL(30, 2)) AS total_sales,
       CAST((200 * line_count + count(*)) // (2 * count(*)) * 0.01 AS DECIMAL(20, 2)) AS lines_per_receipt,
       CAST(
           CAST((CAST(total_sales * 200 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(30, 0)) * 0.01
           AS DECIMAL(30, 2)
       ) AS average_basket
FROM receipt_totals
GROUP BY 1, 2, 3
