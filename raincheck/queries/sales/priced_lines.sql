-- Every line with its day, its amount as staged and its amount after cleaning.
SELECT *,
       CAST(transaction_date AS DATE) AS day,
       quantity * CAST(unit_price AS DECIMAL(20, 2)) AS staged_amount,
       CASE WHEN staged_amount IS NOT NULL THEN if(quantity < 0 OR unit_price < 0, 0, staged_amount) END AS amount
FROM receipt_lines
