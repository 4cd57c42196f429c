-- uses: priced_lines
SELECT if(complete, 'cleaned', 'quarantine') AS destination, day AS sale_date,
       count(*) AS line_count,
       CAST(sum(amount) FILTER (complete) AS DECIMAL(30, 2)) AS total_amount
FROM (
    SELECT *,
           length(transaction_id) <= 50 AND store_id IS NOT NULL AND product_id IS NOT NULL
           AND amount IS NOT NULL AND day IS NOT NULL AS complete
    FROM priced_lines
)
GROUP BY 1, 2
