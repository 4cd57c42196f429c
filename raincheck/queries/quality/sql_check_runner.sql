-- uses: priced_lines
WITH of_day AS (SELECT * FROM priced_lines WHERE day = DATE '2026-04-20'),
results (task_id, comparison_operator, first_value, second_value, passed) AS (
    SELECT 'mean_quantity', 'eq', avg(quantity), NULL, abs(avg(quantity) - 1.5) <= 0.25 FROM receipt_lines
    UNION ALL SELECT 'day_lines', 'gt', count(*), NULL, count(*) > 0 FROM of_day
    UNION ALL
    SELECT 'day_stores', 'between', count(DISTINCT store_id), NULL, count(DISTINCT store_id) BETWEEN 1 AND 5000
    FROM of_day
    UNION ALL SELECT 'max_quantity', 'lte', max(quantity), NULL, max(quantity) <= 1000 FROM receipt_lines
    UNION ALL SELECT 'min_price', 'gte', min(unit_price), NULL, min(unit_price) >= 0 FROM receipt_lines
    UNION ALL
    SELECT 'quantity_range', 'eq', min(quantity), max(quantity), min(quantity) = 0 AND max(quantity) = 1000
    FROM receipt_lines
    UNION ALL SELECT 'null_products', 'lt', count(*), NULL, count(*) < 100 FROM receipt_lines WHERE product_id IS NULL
    UNION ALL SELECT 'no_row', 'eq', NULL, NULL, NULL
)
SELECT task_id, comparison_operator,
       CAST(first_value AS DOUBLE) AS actual_value,
       CAST(second_value AS DOUBLE) AS second_value,
       passed IS TRUE AS check_passed
FROM results
