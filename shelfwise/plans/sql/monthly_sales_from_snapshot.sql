-- Monthly totals by business id from the last snapshot (years pooled).
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at, store_id NULLS FIRST, product_id NULLS FIRST, customer_id NULLS FIRST, transaction_time NULLS FIRST, quantity NULLS FIRST, amount NULLS FIRST, discount NULLS FIRST) AS rn
    FROM purchases WHERE extracted_at < TIMESTAMP '2024-01-02 00:00:00') t
  WHERE rn = 1
),
st AS (SELECT id FROM stores WHERE snapshot_date = DATE '2024-01-01'),
p AS (SELECT id, subcategory_id FROM products WHERE snapshot_date = DATE '2024-01-01'),
sc AS (SELECT id, category_id FROM subcategories WHERE snapshot_date = DATE '2024-01-01'),
c AS (SELECT id FROM categories WHERE snapshot_date = DATE '2024-01-01')
SELECT s.product_id, s.store_id, c.id AS category_id, CAST(month(s.transaction_time) AS INTEGER) AS month_ky,
       CAST(sum(s.quantity) AS BIGINT) AS total_qty, CAST(sum(s.amount) AS DECIMAL(30,2)) AS total_amt,
       CAST(sum(s.discount) AS DECIMAL(30,2)) AS total_dscnt
FROM s JOIN st ON s.store_id = st.id JOIN p ON s.product_id = p.id
JOIN sc ON p.subcategory_id = sc.id JOIN c ON sc.category_id = c.id
GROUP BY 1, 2, 3, 4
