-- Product ids per subcategory, comma-separated in ascending order.
SELECT subcategory_id, string_agg(CAST(id AS VARCHAR), ',' ORDER BY id) AS product_ids, count(*) AS n_products
FROM products WHERE snapshot_date = DATE '2024-01-01' AND subcategory_id IS NOT NULL
GROUP BY subcategory_id
