WITH delays AS (
    SELECT 'sales' AS feed, CAST(imported_at AS DATE) - CAST(transaction_date AS DATE) AS days FROM receipt_lines
    UNION ALL
    SELECT 'weather', CAST(ingested_at AS DATE) - CAST(extraction_timestamp AS DATE) FROM weather_raw
)
SELECT DISTINCT feed, CAST(days AS INTEGER) AS days_late,
       count(*) OVER (PARTITION BY feed, days) AS row_count,
       cume_dist() OVER (PARTITION BY feed ORDER BY days) AS cumulative_share
FROM delays
WHERE days IS NOT NULL
