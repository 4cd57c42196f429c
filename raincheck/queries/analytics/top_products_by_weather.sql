-- uses: lines_by_condition
SELECT city_name, weather_condition,
       CAST(
           row_number() OVER (PARTITION BY city_name, weather_condition ORDER BY sum(amount) DESC, product_id)
           AS INTEGER
       ) AS product_rank,
       product_id, product_name,
       CAST(sum(amount) AS DECIMAL(30, 2)) AS product_sales,
       CAST(sum(quantity) AS BIGINT) AS units
FROM lines_by_condition
GROUP BY city_name, weather_condition, product_id, product_name
QUALIFY product_rank <= 10
