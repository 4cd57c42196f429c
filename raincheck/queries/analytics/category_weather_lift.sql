-- uses: lines_by_condition
WITH shares AS (
    SELECT city_name, weather_condition, category,
           CAST(sum(amount) AS DECIMAL(30, 2)) AS category_sales,
           CAST(category_sales AS DOUBLE)
               / nullif(sum(category_sales) OVER (PARTITION BY city_name, weather_condition), 0) AS sales_share,
           CAST(sum(category_sales) OVER (PARTITION BY city_name, category) AS DOUBLE)
               / nullif(sum(category_sales) OVER (PARTITION BY city_name), 0) AS usual_share
    FROM lines_by_condition
    GROUP BY city_name, weather_condition, category
)
SELECT * EXCLUDE (usual_share), sales_share / nullif(usual_share, 0) AS lift FROM shares
