-- Every constraint violation of the last snapshot's sources.
SELECT 'primary_key' AS "check", 'countries' AS table_name, 'id' AS column_name, id AS id_value, count(*) AS "count" FROM (SELECT * FROM countries WHERE snapshot_date = DATE '2024-01-01') s GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'primary_key' AS "check", 'regions' AS table_name, 'id' AS column_name, id AS id_value, count(*) AS "count" FROM (SELECT * FROM regions WHERE snapshot_date = DATE '2024-01-01') s GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'primary_key' AS "check", 'stores' AS table_name, 'id' AS column_name, id AS id_value, count(*) AS "count" FROM (SELECT * FROM stores WHERE snapshot_date = DATE '2024-01-01') s GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'primary_key' AS "check", 'categories' AS table_name, 'id' AS column_name, id AS id_value, count(*) AS "count" FROM (SELECT * FROM categories WHERE snapshot_date = DATE '2024-01-01') s GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'primary_key' AS "check", 'subcategories' AS table_name, 'id' AS column_name, id AS id_value, count(*) AS "count" FROM (SELECT * FROM subcategories WHERE snapshot_date = DATE '2024-01-01') s GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'primary_key' AS "check", 'products' AS table_name, 'id' AS column_name, id AS id_value, count(*) AS "count" FROM (SELECT * FROM products WHERE snapshot_date = DATE '2024-01-01') s GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'primary_key' AS "check", 'customers' AS table_name, 'id' AS column_name, id AS id_value, count(*) AS "count" FROM (SELECT * FROM customers WHERE snapshot_date = DATE '2024-01-01') s GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'primary_key' AS "check", 'sales' AS table_name, 'id' AS column_name, id AS id_value, count(*) AS "count" FROM (SELECT * FROM purchases WHERE extracted_at < TIMESTAMP '2024-01-02 00:00:00') s GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'foreign_key', 'regions', 'country_id', country_id, count(*) FROM (SELECT * FROM regions WHERE snapshot_date = DATE '2024-01-01') c WHERE country_id IS NOT NULL AND country_id NOT IN (SELECT id FROM (SELECT * FROM countries WHERE snapshot_date = DATE '2024-01-01') p WHERE id IS NOT NULL) GROUP BY country_id
UNION ALL
SELECT 'foreign_key', 'stores', 'region_id', region_id, count(*) FROM (SELECT * FROM stores WHERE snapshot_date = DATE '2024-01-01') c WHERE region_id IS NOT NULL AND region_id NOT IN (SELECT id FROM (SELECT * FROM regions WHERE snapshot_date = DATE '2024-01-01') p WHERE id IS NOT NULL) GROUP BY region_id
UNION ALL
SELECT 'foreign_key', 'subcategories', 'category_id', category_id, count(*) FROM (SELECT * FROM subcategories WHERE snapshot_date = DATE '2024-01-01') c WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM (SELECT * FROM categories WHERE snapshot_date = DATE '2024-01-01') p WHERE id IS NOT NULL) GROUP BY category_id
UNION ALL
SELECT 'foreign_key', 'products', 'subcategory_id', subcategory_id, count(*) FROM (SELECT * FROM products WHERE snapshot_date = DATE '2024-01-01') c WHERE subcategory_id IS NOT NULL AND subcategory_id NOT IN (SELECT id FROM (SELECT * FROM subcategories WHERE snapshot_date = DATE '2024-01-01') p WHERE id IS NOT NULL) GROUP BY subcategory_id
UNION ALL
SELECT 'foreign_key', 'sales', 'store_id', store_id, count(*) FROM (SELECT * FROM purchases WHERE extracted_at < TIMESTAMP '2024-01-02 00:00:00') c WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT id FROM (SELECT * FROM stores WHERE snapshot_date = DATE '2024-01-01') p WHERE id IS NOT NULL) GROUP BY store_id
UNION ALL
SELECT 'foreign_key', 'sales', 'product_id', product_id, count(*) FROM (SELECT * FROM purchases WHERE extracted_at < TIMESTAMP '2024-01-02 00:00:00') c WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM (SELECT * FROM products WHERE snapshot_date = DATE '2024-01-01') p WHERE id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'foreign_key', 'sales', 'customer_id', customer_id, count(*) FROM (SELECT * FROM purchases WHERE extracted_at < TIMESTAMP '2024-01-02 00:00:00') c WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM (SELECT * FROM customers WHERE snapshot_date = DATE '2024-01-01') p WHERE id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'not_null', 'sales', 'store_id', CAST(NULL AS BIGINT), count(*) FROM (SELECT * FROM purchases WHERE extracted_at < TIMESTAMP '2024-01-02 00:00:00') s WHERE store_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'not_null', 'sales', 'product_id', CAST(NULL AS BIGINT), count(*) FROM (SELECT * FROM purchases WHERE extracted_at < TIMESTAMP '2024-01-02 00:00:00') s WHERE product_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'too_long', 'countries', 'country_desc', id, count(*) FROM (SELECT * FROM countries WHERE snapshot_date = DATE '2024-01-01') s WHERE length(country_desc) > 50 GROUP BY id
UNION ALL
SELECT 'too_long', 'regions', 'region_desc', id, count(*) FROM (SELECT * FROM regions WHERE snapshot_date = DATE '2024-01-01') s WHERE length(region_desc) > 50 GROUP BY id
UNION ALL
SELECT 'too_long', 'stores', 'store_desc', id, count(*) FROM (SELECT * FROM stores WHERE snapshot_date = DATE '2024-01-01') s WHERE length(store_desc) > 50 GROUP BY id
UNION ALL
SELECT 'too_long', 'categories', 'category_desc', id, count(*) FROM (SELECT * FROM categories WHERE snapshot_date = DATE '2024-01-01') s WHERE length(category_desc) > 50 GROUP BY id
UNION ALL
SELECT 'too_long', 'subcategories', 'subcategory_desc', id, count(*) FROM (SELECT * FROM subcategories WHERE snapshot_date = DATE '2024-01-01') s WHERE length(subcategory_desc) > 50 GROUP BY id
UNION ALL
SELECT 'too_long', 'products', 'product_desc', id, count(*) FROM (SELECT * FROM products WHERE snapshot_date = DATE '2024-01-01') s WHERE length(product_desc) > 50 GROUP BY id
UNION ALL
SELECT 'too_long', 'customers', 'customer_first_name', id, count(*) FROM (SELECT * FROM customers WHERE snapshot_date = DATE '2024-01-01') s WHERE length(customer_first_name) > 20 GROUP BY id
UNION ALL
SELECT 'too_long', 'customers', 'customer_middle_name', id, count(*) FROM (SELECT * FROM customers WHERE snapshot_date = DATE '2024-01-01') s WHERE length(customer_middle_name) > 20 GROUP BY id
UNION ALL
SELECT 'too_long', 'customers', 'customer_last_name', id, count(*) FROM (SELECT * FROM customers WHERE snapshot_date = DATE '2024-01-01') s WHERE length(customer_last_name) > 20 GROUP BY id
UNION ALL
SELECT 'too_long', 'customers', 'customer_address', id, count(*) FROM (SELECT * FROM customers WHERE snapshot_date = DATE '2024-01-01') s WHERE length(customer_address) > 20 GROUP BY id
UNION ALL
SELECT 'too_large', 'sales', 'amount', id, count(*) FROM (SELECT * FROM purchases WHERE extracted_at < TIMESTAMP '2024-01-02 00:00:00') s WHERE abs(amount) >= 100000000 GROUP BY id
UNION ALL
SELECT 'too_large', 'sales', 'discount', id, count(*) FROM (SELECT * FROM purchases WHERE extracted_at < TIMESTAMP '2024-01-02 00:00:00') s WHERE abs(discount) >= 100000000 GROUP BY id
