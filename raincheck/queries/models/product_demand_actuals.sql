-- The rows of the demand forecast, with all that is known about them apart from the prediction.
WITH sold AS (
    SELECT DATE '2026-04-21' - CAST(7 * weeks AS INTEGER) AS plan_date, store_id, product_id,
           CAST(transaction_date AS DATE) - plan_date AS days_ahead, greatest(quantity, 0) AS units
    FROM receipt_lines, generate_series(0, 3) AS plans(weeks)
    WHERE store_id IN (SELECT store_id FROM stores WHERE is_active) AND product_id IN (SELECT product_id FROM products)
)
SELECT plan_date, store_id, product_id,
       if(plan_date < DATE '2026-04-21', coalesce(sum(units) FILTER (days_ahead BETWEEN 0 AND 4), 0), NULL)
           AS actual_units,
       coalesce(sum(units) FILTER (days_ahead BETWEEN -28 AND -1), 0) * 5 / 28 AS baseline_units
FROM sold
GROUP BY plan_date, store_id, product_id
HAVING min(days_ahead) < 0
