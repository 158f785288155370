-- The sales source as of 2023-12-01: first-sent row per id and its copies.
WITH r AS (SELECT * FROM purchases WHERE extracted_at < TIMESTAMP '2023-12-02 00:00:00')
SELECT f.id, f.store_id, f.product_id, f.customer_id, f.transaction_time, f.quantity, f.amount, f.discount,
       f.extracted_at AS first_extracted_at, c.copies
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at, store_id NULLS FIRST, product_id NULLS FIRST, customer_id NULLS FIRST, transaction_time NULLS FIRST, quantity NULLS FIRST, amount NULLS FIRST, discount NULLS FIRST) AS rn FROM r) f
JOIN (SELECT id, count(*) AS copies FROM r GROUP BY id) c ON f.id = c.id
WHERE f.rn = 1
