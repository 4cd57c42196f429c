-- uses: line_faults
SELECT dimension, missing_id,
       count(*) AS line_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(30, 2)) AS total_amount,
       min(transaction_date) AS first_seen,
       max(transaction_date) AS last_seen
FROM (
    SELECT 'store' AS dimension, store_id AS missing_id, * FROM line_faults WHERE store_unknown
    UNION ALL
    SELECT 'product', product_id, * FROM line_faults WHERE product_unknown
)
GROUP BY ALL
