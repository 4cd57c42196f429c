-- uses: priced_lines
SELECT transaction_id, store_id, product_id, quantity, unit_price, transaction_date
FROM priced_lines
WHERE day = DATE '2026-04-20'
