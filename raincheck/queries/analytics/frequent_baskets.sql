-- Each frequent set carries the list of its baskets, and grows by a higher product id found in them.
WITH RECURSIVE contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY store_id, transaction_id, transaction_date) AS basket, product_id
    FROM receipt_lines
    WHERE store_id IS NOT NULL AND transaction_id IS NOT NULL AND transaction_date IS NOT NULL
      AND product_id IS NOT NULL
),
frequent (members, baskets) AS (
    SELECT [product_id], list(basket) FROM contents GROUP BY product_id
    UNION ALL
    SELECT list_append(members, product_id), list(basket)
    FROM (SELECT members, unnest(baskets) AS basket FROM frequent) JOIN contents USING (basket)
    WHERE product_id > members[-1]
    GROUP BY members, product_id
    HAVING count(*) >= 5 AND count(*) * 2000 >= (SELECT max(basket) FROM contents)
)
SELECT array_to_string(members, ',') AS product_ids,
       CAST(len(members) AS INTEGER) AS set_size,
       len(baskets) AS receipt_count,
       len(baskets) / (SELECT max(basket) FROM contents) AS support
FROM frequent
WHERE len(members) > 1
