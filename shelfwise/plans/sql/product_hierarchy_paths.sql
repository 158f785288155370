-- Each product of the last snapshot with its subcategory and category.
SELECT p.id AS product_id, p.product_desc, p.subcategory_id, sc.subcategory_desc,
       sc.category_id, c.category_desc
FROM (SELECT * FROM products WHERE snapshot_date = DATE '2024-01-01') p
LEFT JOIN (SELECT * FROM subcategories WHERE snapshot_date = DATE '2024-01-01') sc ON p.subcategory_id = sc.id
LEFT JOIN (SELECT * FROM categories WHERE snapshot_date = DATE '2024-01-01') c ON sc.category_id = c.id
