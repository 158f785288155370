-- Discount as a share of amount per category and year-month.
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at, store_id NULLS FIRST, product_id NULLS FIRST, customer_id NULLS FIRST, transaction_time NULLS FIRST, quantity NULLS FIRST, amount NULLS FIRST, discount NULLS FIRST) AS rn
    FROM purchases WHERE extracted_at < TIMESTAMP '2024-01-02 00:00:00') t
  WHERE rn = 1
),
w AS (
  SELECT c.id AS category_id, s.* FROM s
  JOIN (SELECT * FROM products WHERE snapshot_date = DATE '2024-01-01') p ON s.product_id = p.id
  JOIN (SELECT * FROM subcategories WHERE snapshot_date = DATE '2024-01-01') sc ON p.subcategory_id = sc.id
  JOIN (SELECT * FROM categories WHERE snapshot_date = DATE '2024-01-01') c ON sc.category_id = c.id
),
a AS (
  SELECT category_id, CAST(year(transaction_time) * 100 + month(transaction_time) AS INTEGER) AS month_ky,
         CAST(sum(amount) AS DECIMAL(30,2)) AS total_amt,
         CAST(coalesce(sum(discount), 0) AS DECIMAL(30,2)) AS total_dscnt,
         count(*) FILTER (WHERE discount IS NULL) AS null_discounts
  FROM w GROUP BY 1, 2
)
SELECT *, CASE WHEN total_amt = 0 THEN NULL ELSE CAST(total_dscnt AS DOUBLE) / CAST(total_amt AS DOUBLE) END
       AS discount_share
FROM a
