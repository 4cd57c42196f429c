-- uses: priced_lines, weather_daily
WITH lines AS (
    SELECT *,
           coalesce(length(transaction_id) <= 50, false)
           AND store_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL AS complete
    FROM priced_lines
    WHERE day = DATE '2026-04-20'
),
steps AS (
    SELECT 'ods_sales' AS step, count(*) AS row_count, coalesce(sum(amount), 0) AS amount FROM lines WHERE complete
    UNION ALL SELECT 'extract', count(*), NULL FROM lines
    UNION ALL SELECT 'quarantine', count(*), NULL FROM lines WHERE NOT complete
    UNION ALL SELECT 'weather_daily', count(*), NULL FROM weather_daily WHERE date = DATE '2026-04-20'
    UNION ALL
    SELECT unnest(['mart', 'report']), count(DISTINCT store_id), coalesce(sum(amount), 0)
    FROM lines JOIN stores USING (store_id)
    WHERE complete AND is_active
)
SELECT step, row_count, CAST(amount AS DECIMAL(30, 2)) AS total_amount FROM steps
