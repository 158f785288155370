-- Ids repeated or NULL in the last snapshot of each source table.
WITH src AS (
  SELECT 'countries' AS table_name, id FROM countries WHERE snapshot_date = DATE '2024-01-01'
  UNION ALL SELECT 'regions', id FROM regions WHERE snapshot_date = DATE '2024-01-01'
  UNION ALL SELECT 'stores', id FROM stores WHERE snapshot_date = DATE '2024-01-01'
  UNION ALL SELECT 'categories', id FROM categories WHERE snapshot_date = DATE '2024-01-01'
  UNION ALL SELECT 'subcategories', id FROM subcategories WHERE snapshot_date = DATE '2024-01-01'
  UNION ALL SELECT 'products', id FROM products WHERE snapshot_date = DATE '2024-01-01'
  UNION ALL SELECT 'customers', id FROM customers WHERE snapshot_date = DATE '2024-01-01'
  UNION ALL SELECT 'sales', id FROM purchases WHERE extracted_at < TIMESTAMP '2024-01-02 00:00:00'
)
SELECT table_name, id AS id_value, count(*) AS rows FROM src
GROUP BY table_name, id HAVING count(*) > 1 OR id IS NULL
