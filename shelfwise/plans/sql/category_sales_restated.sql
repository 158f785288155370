-- Monthly sales per category, classified by the snapshot in effect when sold and by the last one.
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at, store_id NULLS FIRST, product_id NULLS FIRST, customer_id NULLS FIRST, transaction_time NULLS FIRST, quantity NULLS FIRST, amount NULLS FIRST, discount NULLS FIRST) AS rn
    FROM purchases WHERE extracted_at < TIMESTAMP '2024-01-02 00:00:00') t
  WHERE rn = 1 AND transaction_time IS NOT NULL
),
d AS (SELECT DISTINCT snapshot_date FROM categories),
dated AS (
  SELECT s.*, coalesce((SELECT max(snapshot_date) FROM d WHERE snapshot_date <= CAST(s.transaction_time AS DATE)),
                       (SELECT min(snapshot_date) FROM d)) AS sold_on
  FROM s
),
links AS (
  SELECT DISTINCT p.snapshot_date, p.id AS product_id, c.id AS category_id
  FROM products p
  LEFT JOIN subcategories sc ON sc.id = p.subcategory_id AND sc.snapshot_date = p.snapshot_date
  LEFT JOIN categories c ON c.id = sc.category_id AND c.snapshot_date = p.snapshot_date
),
sides AS (
  SELECT l.category_id, transaction_time, amount, 1 AS sold, 0 AS now
  FROM dated LEFT JOIN links l ON l.product_id = dated.product_id AND l.snapshot_date = dated.sold_on
  UNION ALL
  SELECT l.category_id, transaction_time, amount, 0, 1
  FROM dated LEFT JOIN links l ON l.product_id = dated.product_id AND l.snapshot_date = DATE '2024-01-01'
)
SELECT category_id, CAST(year(transaction_time) * 100 + month(transaction_time) AS INTEGER) AS month_ky,
       CAST(sum(sold) AS BIGINT) AS sold_sales, CAST(sum(sold * coalesce(amount, 0)) AS DECIMAL(30,2)) AS sold_amt,
       CAST(sum(now) AS BIGINT) AS now_sales, CAST(sum(now * coalesce(amount, 0)) AS DECIMAL(30,2)) AS now_amt
FROM sides GROUP BY 1, 2
