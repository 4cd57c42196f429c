-- uses: store_month_sums
SELECT store_id, month, days AS days_count, sales AS monthly_sales, receipts AS monthly_transactions,
       CAST(CAST(receipt_cents AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(20, 2)) AS avg_monthly_receipt,
       CAST((200 * goods + days) // (2 * days) * 0.01 AS DECIMAL(20, 2)) AS avg_unique_products,
       CAST(sign(t) * ((2 * abs(t) + tn) // (2 * tn)) * 0.01 AS DECIMAL(5, 2)) AS avg_monthly_temp,
       CAST(millimetres AS DECIMAL(20, 2)) AS total_precipitation,
       conditions AS weather_variety_days
FROM store_month_sums
