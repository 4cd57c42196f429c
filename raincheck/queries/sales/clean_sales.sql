SELECT transaction_id, store_id, product_id, quantity, unit_price, transaction_date,
       CAST(quantity * CAST(unit_price AS DECIMAL(20, 2)) AS DECIMAL(20, 2)) AS total_amount,
       TIMESTAMP '2026-04-21 02:00:00' AS etl_created_at,
       'sales_transform' AS etl_source,
       'run_20260421' AS etl_batch_id
FROM (
    SELECT * REPLACE (
        if(quantity < 0, 0, quantity) AS quantity,
        CAST(if(unit_price < 0, 0, unit_price) AS DECIMAL(10, 2)) AS unit_price
    )
    FROM receipt_lines
)
