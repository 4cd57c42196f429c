-- uses: priced_lines
SELECT transaction_id, store_id, product_id, quantity, unit_price, transaction_date,
       concat_ws(
           ',',
           if(transaction_id IS NULL, 'null_transaction_id', NULL),
           if(store_id IS NULL, 'null_store_id', NULL),
           if(product_id IS NULL, 'null_product_id', NULL),
           if(quantity IS NULL, 'null_quantity', NULL),
           if(unit_price IS NULL, 'null_unit_price', NULL),
           if(transaction_date IS NULL, 'null_transaction_date', NULL),
           if(length(transaction_id) > 50, 'long_transaction_id', NULL),
           if(quantity < 0, 'negative_quantity', NULL),
           if(unit_price < 0, 'negative_unit_price', NULL),
           if(staged_amount < 0, 'negative_total_amount', NULL),
           if(abs(staged_amount) >= 10000000000, 'total_amount_overflow', NULL)
       ) AS broken_rules
FROM priced_lines
WHERE broken_rules <> ''
