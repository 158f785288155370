-- Staged values too long or too large for the warehouse columns (last snapshot).
WITH s AS (SELECT * FROM purchases WHERE extracted_at < TIMESTAMP '2024-01-02 00:00:00'),
v AS (
  SELECT 'countries' AS table_name, 'country_desc' AS column_name, id AS id_value, length(country_desc) AS n, 50 AS lim
    FROM countries WHERE snapshot_date = DATE '2024-01-01'
  UNION ALL SELECT 'regions', 'region_desc', id, length(region_desc), 50 FROM regions WHERE snapshot_date = DATE '2024-01-01'
  UNION ALL SELECT 'stores', 'store_desc', id, length(store_desc), 50 FROM stores WHERE snapshot_date = DATE '2024-01-01'
  UNION ALL SELECT 'categories', 'category_desc', id, length(category_desc), 50 FROM categories WHERE snapshot_date = DATE '2024-01-01'
  UNION ALL SELECT 'subcategories', 'subcategory_desc', id, length(subcategory_desc), 50 FROM subcategories WHERE snapshot_date = DATE '2024-01-01'
  UNION ALL SELECT 'products', 'product_desc', id, length(product_desc), 50 FROM products WHERE snapshot_date = DATE '2024-01-01'
  UNION ALL SELECT 'customers', 'customer_first_name', id, length(customer_first_name), 20 FROM customers WHERE snapshot_date = DATE '2024-01-01'
  UNION ALL SELECT 'customers', 'customer_middle_name', id, length(customer_middle_name), 20 FROM customers WHERE snapshot_date = DATE '2024-01-01'
  UNION ALL SELECT 'customers', 'customer_last_name', id, length(customer_last_name), 20 FROM customers WHERE snapshot_date = DATE '2024-01-01'
  UNION ALL SELECT 'customers', 'customer_address', id, length(customer_address), 20 FROM customers WHERE snapshot_date = DATE '2024-01-01'
)
SELECT DISTINCT table_name, column_name, id_value, CAST(n AS INTEGER) AS value_length FROM v WHERE n > lim
UNION ALL
SELECT DISTINCT 'sales', 'amount', id, CAST(NULL AS INTEGER) FROM s WHERE abs(amount) >= 100000000
UNION ALL
SELECT DISTINCT 'sales', 'discount', id, CAST(NULL AS INTEGER) FROM s WHERE abs(discount) >= 100000000
