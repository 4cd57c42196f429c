-- uses: priced_lines
WITH counts AS (
    SELECT count(*) FILTER (amount < 0) AS no_negative_amounts,
           count(*) - count(store_id) AS no_null_store_ids,
           count(*) FILTER (transaction_date > TIMESTAMP '2026-04-21 13:00:00') AS no_future_transactions
    FROM priced_lines
)
SELECT check_name, actual_value, CAST(0 AS BIGINT) AS expected_value, actual_value = 0 AS check_passed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE actual_value)
