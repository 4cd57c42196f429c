WITH split AS (
    SELECT *,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){6}') AS six_fields,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
           ) AS f
    FROM sales_csv_lines
    WHERE line_no <> 1 AND line_text <> ''
),
checked AS (
    SELECT *,
           coalesce(
               six_fields
               AND length(f[1]) BETWEEN 1 AND 50
               AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
               AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
               AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
               AND regexp_full_match(f[5], '-?[0-9]{1,8}(\.[0-9]{1,2})?')
               AND length(f[6]) = 19 AND CAST(TRY_CAST(f[6] AS TIMESTAMP) AS VARCHAR) = f[6],
               false
           ) AS accepted
    FROM split
)
SELECT source_file, line_no, accepted,
       if(accepted, f[1], NULL) AS transaction_id,
       CAST(if(accepted, f[2], NULL) AS BIGINT) AS store_id,
       CAST(if(accepted, f[3], NULL) AS BIGINT) AS product_id,
       CAST(if(accepted, f[4], NULL) AS INTEGER) AS quantity,
       CAST(if(accepted, f[5], NULL) AS DECIMAL(10, 2)) AS unit_price,
       CAST(if(accepted, f[6], NULL) AS TIMESTAMP) AS transaction_date,
       received_at AS imported_at,
       strftime(received_at, 'batch_%Y%m%d_%H%M%S') AS batch_id
FROM checked
