-- Sales per category for every month of the sales years, zeros where none.
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at, store_id NULLS FIRST, product_id NULLS FIRST, customer_id NULLS FIRST, transaction_time NULLS FIRST, quantity NULLS FIRST, amount NULLS FIRST, discount NULLS FIRST) AS rn
    FROM purchases WHERE extracted_at < TIMESTAMP '2024-01-02 00:00:00') t
  WHERE rn = 1
),
cats AS (SELECT DISTINCT id FROM categories WHERE snapshot_date = DATE '2024-01-01'),
months AS (
  SELECT CAST(year(m) * 100 + month(m) AS INTEGER) AS month_ky
  FROM (SELECT unnest(generate_series(make_date(CAST(year(min(transaction_time)) AS BIGINT), 1, 1),
                                      make_date(CAST(year(max(transaction_time)) AS BIGINT), 12, 1),
                                      INTERVAL 1 MONTH)) AS m FROM s) t
),
w AS (
  SELECT c.id AS category_id, s.* FROM s
  JOIN (SELECT * FROM products WHERE snapshot_date = DATE '2024-01-01') p ON s.product_id = p.id
  JOIN (SELECT * FROM subcategories WHERE snapshot_date = DATE '2024-01-01') sc ON p.subcategory_id = sc.id
  JOIN (SELECT * FROM categories WHERE snapshot_date = DATE '2024-01-01') c ON sc.category_id = c.id
),
a AS (
  SELECT category_id, CAST(year(transaction_time) * 100 + month(transaction_time) AS INTEGER) AS month_ky,
         count(*) AS sales, sum(quantity) AS total_qty, sum(amount) AS total_amt, sum(discount) AS total_dscnt
  FROM w GROUP BY 1, 2
)
SELECT cats.id AS category_id, months.month_ky, CAST(coalesce(a.sales, 0) AS BIGINT) AS sales,
       CAST(coalesce(a.total_qty, 0) AS BIGINT) AS total_qty,
       CAST(coalesce(a.total_amt, 0) AS DECIMAL(30,2)) AS total_amt,
       CAST(coalesce(a.total_dscnt, 0) AS DECIMAL(30,2)) AS total_dscnt
FROM cats CROSS JOIN months
LEFT JOIN a ON a.category_id = cats.id AND a.month_ky = months.month_ky
