-- uses: priced_lines, store_day_sales
SELECT *,
       (
           SELECT CAST(bool_or(amount < 0) IS TRUE AS INTEGER)
                + CAST(bool_or(store_id IS NULL) AS INTEGER)
                + CAST(bool_or(transaction_date > TIMESTAMP '2026-04-21 03:00:00') AS INTEGER)
           FROM priced_lines
           WHERE day = DATE '2026-04-20'
       ) AS failed_checks
FROM store_day_sales
WHERE report_date = DATE '2026-04-20'
