-- uses: priced_lines
WITH valid AS (
    SELECT product_id, received_at AS valid_from, category, base_price
    FROM product_updates
    WHERE product_id IS NOT NULL AND length(product_name) <= 200 AND length(category) <= 100
      AND (length(subcategory) <= 100) IS NOT FALSE
    QUALIFY update_id = max(update_id) OVER (PARTITION BY product_id, received_at)
),
changes AS (
    SELECT *
    FROM (SELECT product_id, category, base_price FROM products UNION ALL BY NAME SELECT * FROM valid)
    WINDOW history AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
    QUALIFY category IS DISTINCT FROM lag(category) OVER history
         OR base_price IS DISTINCT FROM lag(base_price) OVER history
),
versions AS (
    SELECT product_id, CAST(row_number() OVER history AS INTEGER) AS version_no,
           valid_from, lead(valid_from) OVER history AS valid_to, category, base_price
    FROM changes
    WINDOW history AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
)
SELECT v.product_id, version_no, valid_from, valid_to, category, base_price,
       count(l.product_id) AS line_count,
       CAST(coalesce(sum(greatest(quantity, 0)), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(30, 2)) AS total_sales,
       CAST(units * CAST(base_price AS DECIMAL(19, 2)) AS DECIMAL(30, 2)) AS list_sales
FROM versions AS v
LEFT JOIN priced_lines AS l
       ON l.product_id = v.product_id
      AND transaction_date >= coalesce(valid_from, '-infinity') AND transaction_date < coalesce(valid_to, 'infinity')
GROUP BY v.product_id, version_no, valid_from, valid_to, category, base_price
