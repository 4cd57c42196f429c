-- uses: priced_lines, city_observations
WITH sold AS (
    SELECT city_name, date_trunc('hour', transaction_date) AS hour_start,
           count(*) AS line_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(30, 2)) AS total_sales
    FROM priced_lines JOIN stores USING (store_id)
    WHERE is_active AND day IS NOT NULL
    GROUP BY ALL
),
measured AS (
    SELECT city_name, date_trunc('hour', extraction_timestamp) AS hour_start,
           min(extracted_temperature) AS min_temperature, max(extracted_temperature) AS max_temperature
    FROM city_observations
    GROUP BY ALL
)
SELECT * FROM sold LEFT JOIN measured USING (city_name, hour_start)
