-- uses: active_store_days
SELECT store_id, this.report_date, this.total_sales,
       CAST(sum(other.total_sales) FILTER (this.report_date - other.report_date < 7) AS DECIMAL(30, 2)) AS sales_7d,
       CAST(count(*) FILTER (this.report_date - other.report_date < 7) AS INTEGER) AS days_7d,
       CAST(
           this.total_sales - max(other.total_sales) FILTER (this.report_date - other.report_date = 7)
           AS DECIMAL(30, 2)
       ) AS change_vs_last_week
FROM active_store_days AS this JOIN active_store_days AS other USING (store_id)
WHERE this.report_date - other.report_date BETWEEN 0 AND 7
GROUP BY 1, 2, 3
