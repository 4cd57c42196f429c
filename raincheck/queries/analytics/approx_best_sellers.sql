SELECT city_name, product_id,
       CAST(sum(count(*)) OVER (PARTITION BY city_name) AS BIGINT) AS city_lines,
       count(*) AS approx_lines
FROM receipt_lines JOIN stores USING (store_id)
WHERE product_id IS NOT NULL
GROUP BY city_name, product_id
QUALIFY approx_lines * 100 >= city_lines
