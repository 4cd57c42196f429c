-- uses: priced_lines
WITH sums AS (
    SELECT count(DISTINCT transaction_id) AS n, count(*) AS lines, coalesce(sum(staged_amount), 0) AS revenue,
           CAST(coalesce(sum(staged_amount) FILTER (transaction_id IS NOT NULL), 0) * 100 AS HUGEINT) AS cents
    FROM priced_lines
)
SELECT n AS receipt_count, lines AS line_count, CAST(revenue AS DECIMAL(30, 2)) AS total_revenue,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + n) // nullif(2 * n, 0)) AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(30, 2))
           AS average_basket
FROM sums
