-- Per named customer: sales, spend, first and last purchase, stores visited.
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at, store_id NULLS FIRST, product_id NULLS FIRST, customer_id NULLS FIRST, transaction_time NULLS FIRST, quantity NULLS FIRST, amount NULLS FIRST, discount NULLS FIRST) AS rn
    FROM purchases WHERE extracted_at < TIMESTAMP '2024-01-02 00:00:00') t
  WHERE rn = 1
)
SELECT customer_id, count(*) AS sales, CAST(sum(quantity) AS BIGINT) AS total_qty,
       CAST(sum(amount) AS DECIMAL(30,2)) AS total_amt, CAST(sum(discount) AS DECIMAL(30,2)) AS total_dscnt,
       min(transaction_time) AS first_purchase, max(transaction_time) AS last_purchase,
       count(DISTINCT store_id) AS stores
FROM s WHERE customer_id IS NOT NULL GROUP BY customer_id
