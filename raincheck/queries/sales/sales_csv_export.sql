SELECT transaction_id, store_id, product_id, quantity, unit_price, transaction_date FROM receipt_lines
