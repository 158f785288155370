-- Non-NULL references in the last snapshot that name no parent row.
WITH d AS (SELECT DATE '2024-01-01' AS d),
sales AS (SELECT * FROM purchases WHERE extracted_at < TIMESTAMP '2024-01-02 00:00:00'),
edges AS (
  SELECT 'regions' AS child_table, 'country_id' AS child_column, r.country_id AS ref FROM regions r
    WHERE r.snapshot_date = DATE '2024-01-01' AND r.country_id NOT IN (SELECT id FROM countries WHERE snapshot_date = DATE '2024-01-01')
  UNION ALL SELECT 'stores', 'region_id', s.region_id FROM stores s
    WHERE s.snapshot_date = DATE '2024-01-01' AND s.region_id NOT IN (SELECT id FROM regions WHERE snapshot_date = DATE '2024-01-01')
  UNION ALL SELECT 'subcategories', 'category_id', s.category_id FROM subcategories s
    WHERE s.snapshot_date = DATE '2024-01-01' AND s.category_id NOT IN (SELECT id FROM categories WHERE snapshot_date = DATE '2024-01-01')
  UNION ALL SELECT 'products', 'subcategory_id', p.subcategory_id FROM products p
    WHERE p.snapshot_date = DATE '2024-01-01' AND p.subcategory_id NOT IN (SELECT id FROM subcategories WHERE snapshot_date = DATE '2024-01-01')
  UNION ALL SELECT 'sales', 'store_id', store_id FROM sales
    WHERE store_id NOT IN (SELECT id FROM stores WHERE snapshot_date = DATE '2024-01-01')
  UNION ALL SELECT 'sales', 'product_id', product_id FROM sales
    WHERE product_id NOT IN (SELECT id FROM products WHERE snapshot_date = DATE '2024-01-01')
  UNION ALL SELECT 'sales', 'customer_id', customer_id FROM sales
    WHERE customer_id NOT IN (SELECT id FROM customers WHERE snapshot_date = DATE '2024-01-01')
)
SELECT child_table, child_column, ref AS missing_id, count(*) AS rows FROM edges
WHERE ref IS NOT NULL GROUP BY 1, 2, 3
