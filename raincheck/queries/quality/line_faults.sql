-- uses: priced_lines
SELECT *,
       (store_id IN (SELECT store_id FROM stores)) IS NOT TRUE AS store_unknown,
       (product_id IN (SELECT product_id FROM products)) IS NOT TRUE AS product_unknown,
       transaction_date > TIMESTAMP '2026-04-21 12:00:00' AS in_future
FROM priced_lines
