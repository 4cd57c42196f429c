WITH valid AS (
    SELECT *,
           row_number() OVER (PARTITION BY store_id ORDER BY received_at, update_id) AS turn,
           received_at AS etl_created_at,
           received_at AS etl_updated_at
    FROM store_updates
    WHERE store_id IS NOT NULL AND city_id IS NOT NULL
      AND length(store_name) <= 100 AND length(city_name) <= 50
      AND (store_type IN ('supermarket', 'hypermarket', 'convenience', 'discount')) IS NOT FALSE
),
history AS (SELECT *, 0 AS turn FROM stores UNION ALL BY NAME SELECT * FROM valid)
SELECT store_id,
       last(store_name ORDER BY turn) AS store_name,
       first(city_id ORDER BY turn) AS city_id,
       last(city_name ORDER BY turn) AS city_name,
       last(store_type ORDER BY turn) AS store_type,
       first(opening_date ORDER BY turn) AS opening_date,
       first(is_active ORDER BY turn) AS is_active,
       first(etl_created_at ORDER BY turn) AS etl_created_at,
       last(etl_updated_at ORDER BY turn) AS etl_updated_at
FROM history
GROUP BY store_id
