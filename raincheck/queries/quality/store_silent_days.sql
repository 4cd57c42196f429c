-- uses: priced_lines
WITH due AS (
    SELECT store_id,
           CAST(unnest(generate_series(greatest(opening_date, DATE '2025-12-15'), DATE '2026-04-20', INTERVAL 1 DAY))
               AS DATE) AS day
    FROM stores
    WHERE is_active
),
silent AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY store_id ORDER BY day) AS INTEGER) AS run
    FROM due ANTI JOIN priced_lines USING (store_id, day)
)
SELECT store_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS silent_days,
       max(day) = DATE '2026-04-20' AS ongoing
FROM silent
GROUP BY store_id, run
