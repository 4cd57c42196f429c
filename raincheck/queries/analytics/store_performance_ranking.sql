-- By brute force: each store is compared with every other store of its month.
-- uses: store_month_sums
WITH standing AS (
    SELECT this.month, this.store_id,
           count(*) FILTER (other.sales > this.sales) AS better,
           count(*) FILTER (other.sales > this.sales AND other.city_name = this.city_name) AS better_in_city,
           count(*) FILTER (other.city_name = this.city_name) AS peers,
           sum(other.sales) FILTER (other.city_name = this.city_name) AS peer_sales,
           CAST(max(other.sales) FILTER (other.city_name = this.city_name) * 100 AS HUGEINT) AS best_cents
    FROM store_month_sums AS this JOIN store_month_sums AS other USING (month)
    WHERE month >= DATE '2026-02-01'
    GROUP BY ALL
)
SELECT month, store_id, city_name, store_name, sales AS monthly_sales_rub, receipts AS monthly_transactions,
       CAST(CAST(receipt_cents AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(20, 2)) AS avg_receipt_rub,
       CAST(better_in_city + 1 AS INTEGER) AS city_rank,
       CAST(better + 1 AS INTEGER) AS overall_rank,
       CAST(sales - previous AS DECIMAL(30, 2)) AS sales_change_mom,
       CASE sign(sales - previous) WHEN 1 THEN '📈 Рост' WHEN -1 THEN '📉 Падение' ELSE '➡️ Без изменений' END AS trend,
       CASE
           WHEN 5 * sales * peers > 6 * peer_sales THEN 'Выше среднего'
           WHEN 5 * sales * peers < 4 * peer_sales THEN 'Ниже среднего'
           ELSE '✓ В пределах нормы'
       END AS vs_city_avg,
       CAST((CAST(sales * 200000 AS HUGEINT) + best_cents) // nullif(2 * best_cents, 0) AS INTEGER) * 0.1 || '%'
           AS pct_of_leader,
       CAST(sign(t) * ((abs(t) + 5 * tn) // (10 * tn)) * 0.1 AS DECIMAL(5, 1)) AS avg_temp_c
FROM (
    SELECT *,
           (
               SELECT arg_max(earlier.sales, earlier.month)
               FROM store_month_sums AS earlier
               WHERE earlier.store_id = m.store_id AND earlier.month < m.month AND earlier.month >= DATE '2026-01-01'
           ) AS previous
    FROM store_month_sums AS m
)
JOIN standing USING (month, store_id)
