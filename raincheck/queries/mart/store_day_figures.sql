-- Sales figures per store and day: of all lines, and of just those in time for the nightly job.
-- uses: priced_lines
WITH scoped AS (
    SELECT *, coalesce(sum(amount) OVER (PARTITION BY all_lines, day, store_id, category), 0) AS category_amount
    FROM (SELECT *, unnest([true, false]) AS all_lines FROM priced_lines)
    LEFT JOIN products USING (product_id)
    WHERE day IS NOT NULL AND (all_lines OR imported_at < day + INTERVAL 26 HOUR)
),
sums AS (
    SELECT all_lines, day, store_id,
           coalesce(sum(amount), 0) AS takings,
           (CAST(sum(amount) * 200 AS HUGEINT) + count(amount)) // (2 * count(amount)) AS mean_cents,
           count(DISTINCT transaction_id) AS receipts,
           count(DISTINCT product_id) AS goods,
           first(category ORDER BY category_amount DESC, category) FILTER (category IS NOT NULL) AS best
    FROM scoped
    GROUP BY ALL
)
SELECT all_lines, day AS report_date, city_id, city_name, store_id, store_name,
       CAST(takings AS DECIMAL(30, 2)) AS total_sales,
       receipts AS total_transactions,
       CAST(CAST(mean_cents AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(20, 2)) AS avg_receipt,
       goods AS unique_products_sold,
       coalesce(best, 'Не определено') AS top_category
FROM sums JOIN stores USING (store_id)
