-- uses: line_faults
WITH counts AS (
    SELECT count(*) FILTER (due AND amount < 0) AS negative_amounts_count,
           count(*) FILTER (due AND store_id IS NULL) AS null_store_ids,
           count(*) FILTER (in_future) AS future_transactions,
           count(*) FILTER (due AND store_unknown) AS orphaned_store_records,
           count(*) FILTER (due AND product_unknown) AS orphaned_product_records,
           count(*) FILTER (due AND quantity > 1000) AS suspicious_quantities,
           count(*) FILTER (due AND amount > 50000) AS suspicious_receipts,
           least(count(*) FILTER (due), 1) AS has_data_for_yesterday
    FROM (SELECT *, day = DATE '2026-04-20' AS due FROM line_faults)
)
SELECT check_name, actual_value,
       CAST(check_name = 'has_data_for_yesterday' AS BIGINT) AS expected_value,
       actual_value = expected_value AS check_passed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE actual_value)
