-- Sale ids sent more than once, with versions and the quantity change.
WITH r AS (
  SELECT *,
    row_number() OVER (PARTITION BY id ORDER BY extracted_at, store_id NULLS FIRST, product_id NULLS FIRST,
      customer_id NULLS FIRST, transaction_time NULLS FIRST, quantity NULLS FIRST, amount NULLS FIRST,
      discount NULLS FIRST) AS first_rank,
    row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, store_id DESC NULLS LAST,
      product_id DESC NULLS LAST, customer_id DESC NULLS LAST, transaction_time DESC NULLS LAST,
      quantity DESC NULLS LAST, amount DESC NULLS LAST, discount DESC NULLS LAST) AS last_rank
  FROM purchases
)
SELECT id, count(*) AS copies,
       count(DISTINCT (store_id, product_id, customer_id, transaction_time, quantity, amount, discount)) AS versions,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at,
       count(DISTINCT (store_id, product_id, customer_id, transaction_time, quantity, amount, discount)) > 1 AS edited,
       CAST(max(quantity) FILTER (WHERE last_rank = 1) - max(quantity) FILTER (WHERE first_rank = 1) AS BIGINT)
         AS quantity_delta
FROM r GROUP BY id HAVING count(*) >= 2
