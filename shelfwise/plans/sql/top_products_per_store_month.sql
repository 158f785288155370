-- The three products with the highest amount per store and year-month.
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at, store_id NULLS FIRST, product_id NULLS FIRST, customer_id NULLS FIRST, transaction_time NULLS FIRST, quantity NULLS FIRST, amount NULLS FIRST, discount NULLS FIRST) AS rn
    FROM purchases WHERE extracted_at < TIMESTAMP '2024-01-02 00:00:00') t
  WHERE rn = 1
),
g AS (
  SELECT store_id, CAST(year(transaction_time) * 100 + month(transaction_time) AS INTEGER) AS month_ky,
         product_id, CAST(sum(amount) AS DECIMAL(30,2)) AS total_amt
  FROM s GROUP BY 1, 2, 3
)
SELECT store_id, month_ky, CAST(rnk AS INTEGER) AS rank, product_id, total_amt FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id, month_ky ORDER BY total_amt DESC, product_id) AS rnk FROM g
) t WHERE rnk <= 3
