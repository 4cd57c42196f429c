WITH results (expectation, column_name, checked_rows, unexpected_rows) AS (
    SELECT 'not_null', 'transaction_id', count(*), count(*) - count(transaction_id) FROM receipt_lines
    UNION ALL SELECT 'not_null', 'store_id', count(*), count(*) - count(store_id) FROM receipt_lines
    UNION ALL SELECT 'not_null', 'product_id', count(*), count(*) - count(product_id) FROM receipt_lines
    UNION ALL
    SELECT 'between', 'quantity', count(quantity), count(*) FILTER (quantity NOT BETWEEN 0 AND 1000)
    FROM receipt_lines
    UNION ALL SELECT 'between', 'unit_price', count(unit_price), count(*) FILTER (unit_price < 0) FROM receipt_lines
    UNION ALL
    SELECT 'between', 'transaction_date', count(transaction_date),
           count(*) FILTER (transaction_date > TIMESTAMP '2026-04-21 12:00:00')
    FROM receipt_lines
    UNION ALL
    SELECT 'unique', 'transaction_id', count(transaction_id), count(*) FILTER (uses > 1)
    FROM (SELECT *, count(transaction_id) OVER (PARTITION BY transaction_id) AS uses FROM receipt_lines)
)
SELECT *, unexpected_rows = 0 AS success FROM results
