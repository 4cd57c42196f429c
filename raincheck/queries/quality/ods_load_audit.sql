-- uses: line_faults, reporting_days
WITH audits AS (SELECT unnest(['before', 'after']) AS audit),
staged AS (
    SELECT *,
           audit = 'after' AND day BETWEEN DATE '2026-04-14' AND DATE '2026-04-20' AS reloaded,
           reloaded OR imported_at < DATE '2026-04-20' AS loaded,
           if(reloaded, amount, staged_amount) AS loaded_amount
    FROM line_faults, audits
    WHERE day IS NOT NULL
),
counts AS (
    SELECT audit, day AS sale_date,
           count(*) FILTER (loaded AND loaded_amount < 0) AS negative_amounts_count,
           count(*) FILTER (loaded AND store_id IS NULL) AS null_store_ids,
           any_value(future_lines) AS future_transactions,
           count(*) FILTER (loaded AND store_unknown) AS orphaned_store_records,
           count(*) FILTER (loaded AND product_unknown) AS orphaned_product_records,
           count(*) FILTER (loaded AND quantity > 1000) AS suspicious_quantities,
           count(*) FILTER (loaded AND loaded_amount > 50000) AS suspicious_receipts,
           least(count(*) FILTER (loaded), 1) AS has_data_for_yesterday,
           count(*) FILTER (NOT loaded) AS unloaded_lines
    FROM (
        SELECT *,
               (SELECT count(*) FROM staged WHERE staged.audit = audits.audit AND loaded AND in_future) AS future_lines
        FROM audits, reporting_days
    )
    LEFT JOIN staged USING (audit, day)
    GROUP BY audit, day
)
SELECT audit, sale_date, check_name, actual_value,
       CAST(check_name = 'has_data_for_yesterday' AS BIGINT) AS expected_value,
       actual_value = expected_value AS check_passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (audit, sale_date)) INTO NAME check_name VALUE actual_value)
