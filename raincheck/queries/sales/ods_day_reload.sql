-- uses: priced_lines
SELECT day AS sale_date,
       if(day BETWEEN DATE '2026-04-14' AND DATE '2026-04-20', 'second', 'first') AS etl_batch_id,
       count(*) AS line_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(30, 2)) AS total_amount
FROM priced_lines
WHERE day IS NOT NULL AND (etl_batch_id = 'second' OR imported_at < TIMESTAMP '2026-04-14 12:00:00')
GROUP BY ALL
