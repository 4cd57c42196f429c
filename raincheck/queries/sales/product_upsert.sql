WITH valid AS (
    SELECT *,
           row_number() OVER (PARTITION BY product_id ORDER BY received_at, update_id) AS turn,
           received_at AS etl_created_at,
           received_at AS etl_updated_at
    FROM product_updates
    WHERE product_id IS NOT NULL AND length(product_name) <= 200 AND length(category) <= 100
      AND (length(subcategory) <= 100) IS NOT FALSE
),
history AS (SELECT *, 0 AS turn FROM products UNION ALL BY NAME SELECT * FROM valid)
SELECT product_id,
       last(product_name ORDER BY turn) AS product_name,
       last(category ORDER BY turn) AS category,
       first(subcategory ORDER BY turn) AS subcategory,
       last(base_price ORDER BY turn) AS base_price,
       first(is_active ORDER BY turn) AS is_active,
       first(etl_created_at ORDER BY turn) AS etl_created_at,
       last(etl_updated_at ORDER BY turn) AS etl_updated_at
FROM history
GROUP BY product_id
