-- Per dimension table and snapshot date: new, returned, deleted, changed, moved and unchanged members.
SELECT 'countries' AS table_name, snapshot_date,
       count(*) FILTER (WHERE kind = 'new') AS new, count(*) FILTER (WHERE kind = 'returned') AS returned,
       count(*) FILTER (WHERE kind = 'deleted') AS deleted, count(*) FILTER (WHERE kind = 'changed') AS changed,
       count(*) FILTER (WHERE kind = 'moved') AS moved, count(*) FILTER (WHERE kind = 'unchanged') AS unchanged
FROM (
  SELECT cur.snapshot_date,
         CASE
           WHEN prev.id IS NULL AND NOT EXISTS (
             SELECT 1 FROM countries e WHERE e.id = cur.id AND e.snapshot_date < d.p) THEN 'new'
           WHEN prev.id IS NULL THEN 'returned'
           WHEN false THEN 'moved'
           WHEN prev.country_desc IS DISTINCT FROM cur.country_desc THEN 'changed'
           ELSE 'unchanged'
         END AS kind
  FROM countries cur
  JOIN (SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
        FROM (SELECT DISTINCT snapshot_date FROM countries) x) d ON cur.snapshot_date = d.d
  LEFT JOIN countries prev ON prev.id = cur.id AND prev.snapshot_date = d.p
  WHERE d.p IS NOT NULL
  UNION ALL
  SELECT d.d, 'deleted'
  FROM countries prev
  JOIN (SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
        FROM (SELECT DISTINCT snapshot_date FROM countries) x) d ON prev.snapshot_date = d.p
  WHERE NOT EXISTS (SELECT 1 FROM countries c WHERE c.id = prev.id AND c.snapshot_date = d.d)
) k
GROUP BY snapshot_date
UNION ALL
SELECT 'regions' AS table_name, snapshot_date,
       count(*) FILTER (WHERE kind = 'new') AS new, count(*) FILTER (WHERE kind = 'returned') AS returned,
       count(*) FILTER (WHERE kind = 'deleted') AS deleted, count(*) FILTER (WHERE kind = 'changed') AS changed,
       count(*) FILTER (WHERE kind = 'moved') AS moved, count(*) FILTER (WHERE kind = 'unchanged') AS unchanged
FROM (
  SELECT cur.snapshot_date,
         CASE
           WHEN prev.id IS NULL AND NOT EXISTS (
             SELECT 1 FROM regions e WHERE e.id = cur.id AND e.snapshot_date < d.p) THEN 'new'
           WHEN prev.id IS NULL THEN 'returned'
           WHEN prev.country_id IS DISTINCT FROM cur.country_id THEN 'moved'
           WHEN prev.region_desc IS DISTINCT FROM cur.region_desc THEN 'changed'
           ELSE 'unchanged'
         END AS kind
  FROM regions cur
  JOIN (SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
        FROM (SELECT DISTINCT snapshot_date FROM regions) x) d ON cur.snapshot_date = d.d
  LEFT JOIN regions prev ON prev.id = cur.id AND prev.snapshot_date = d.p
  WHERE d.p IS NOT NULL
  UNION ALL
  SELECT d.d, 'deleted'
  FROM regions prev
  JOIN (SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
        FROM (SELECT DISTINCT snapshot_date FROM regions) x) d ON prev.snapshot_date = d.p
  WHERE NOT EXISTS (SELECT 1 FROM regions c WHERE c.id = prev.id AND c.snapshot_date = d.d)
) k
GROUP BY snapshot_date
UNION ALL
SELECT 'stores' AS table_name, snapshot_date,
       count(*) FILTER (WHERE kind = 'new') AS new, count(*) FILTER (WHERE kind = 'returned') AS returned,
       count(*) FILTER (WHERE kind = 'deleted') AS deleted, count(*) FILTER (WHERE kind = 'changed') AS changed,
       count(*) FILTER (WHERE kind = 'moved') AS moved, count(*) FILTER (WHERE kind = 'unchanged') AS unchanged
FROM (
  SELECT cur.snapshot_date,
         CASE
           WHEN prev.id IS NULL AND NOT EXISTS (
             SELECT 1 FROM stores e WHERE e.id = cur.id AND e.snapshot_date < d.p) THEN 'new'
           WHEN prev.id IS NULL THEN 'returned'
           WHEN prev.region_id IS DISTINCT FROM cur.region_id THEN 'moved'
           WHEN prev.store_desc IS DISTINCT FROM cur.store_desc THEN 'changed'
           ELSE 'unchanged'
         END AS kind
  FROM stores cur
  JOIN (SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
        FROM (SELECT DISTINCT snapshot_date FROM stores) x) d ON cur.snapshot_date = d.d
  LEFT JOIN stores prev ON prev.id = cur.id AND prev.snapshot_date = d.p
  WHERE d.p IS NOT NULL
  UNION ALL
  SELECT d.d, 'deleted'
  FROM stores prev
  JOIN (SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
        FROM (SELECT DISTINCT snapshot_date FROM stores) x) d ON prev.snapshot_date = d.p
  WHERE NOT EXISTS (SELECT 1 FROM stores c WHERE c.id = prev.id AND c.snapshot_date = d.d)
) k
GROUP BY snapshot_date
UNION ALL
SELECT 'categories' AS table_name, snapshot_date,
       count(*) FILTER (WHERE kind = 'new') AS new, count(*) FILTER (WHERE kind = 'returned') AS returned,
       count(*) FILTER (WHERE kind = 'deleted') AS deleted, count(*) FILTER (WHERE kind = 'changed') AS changed,
       count(*) FILTER (WHERE kind = 'moved') AS moved, count(*) FILTER (WHERE kind = 'unchanged') AS unchanged
FROM (
  SELECT cur.snapshot_date,
         CASE
           WHEN prev.id IS NULL AND NOT EXISTS (
             SELECT 1 FROM categories e WHERE e.id = cur.id AND e.snapshot_date < d.p) THEN 'new'
           WHEN prev.id IS NULL THEN 'returned'
           WHEN false THEN 'moved'
           WHEN prev.category_desc IS DISTINCT FROM cur.category_desc THEN 'changed'
           ELSE 'unchanged'
         END AS kind
  FROM categories cur
  JOIN (SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
        FROM (SELECT DISTINCT snapshot_date FROM categories) x) d ON cur.snapshot_date = d.d
  LEFT JOIN categories prev ON prev.id = cur.id AND prev.snapshot_date = d.p
  WHERE d.p IS NOT NULL
  UNION ALL
  SELECT d.d, 'deleted'
  FROM categories prev
  JOIN (SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
        FROM (SELECT DISTINCT snapshot_date FROM categories) x) d ON prev.snapshot_date = d.p
  WHERE NOT EXISTS (SELECT 1 FROM categories c WHERE c.id = prev.id AND c.snapshot_date = d.d)
) k
GROUP BY snapshot_date
UNION ALL
SELECT 'subcategories' AS table_name, snapshot_date,
       count(*) FILTER (WHERE kind = 'new') AS new, count(*) FILTER (WHERE kind = 'returned') AS returned,
       count(*) FILTER (WHERE kind = 'deleted') AS deleted, count(*) FILTER (WHERE kind = 'changed') AS changed,
       count(*) FILTER (WHERE kind = 'moved') AS moved, count(*) FILTER (WHERE kind = 'unchanged') AS unchanged
FROM (
  SELECT cur.snapshot_date,
         CASE
           WHEN prev.id IS NULL AND NOT EXISTS (
             SELECT 1 FROM subcategories e WHERE e.id = cur.id AND e.snapshot_date < d.p) THEN 'new'
           WHEN prev.id IS NULL THEN 'returned'
           WHEN prev.category_id IS DISTINCT FROM cur.category_id THEN 'moved'
           WHEN prev.subcategory_desc IS DISTINCT FROM cur.subcategory_desc THEN 'changed'
           ELSE 'unchanged'
         END AS kind
  FROM subcategories cur
  JOIN (SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
        FROM (SELECT DISTINCT snapshot_date FROM subcategories) x) d ON cur.snapshot_date = d.d
  LEFT JOIN subcategories prev ON prev.id = cur.id AND prev.snapshot_date = d.p
  WHERE d.p IS NOT NULL
  UNION ALL
  SELECT d.d, 'deleted'
  FROM subcategories prev
  JOIN (SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
        FROM (SELECT DISTINCT snapshot_date FROM subcategories) x) d ON prev.snapshot_date = d.p
  WHERE NOT EXISTS (SELECT 1 FROM subcategories c WHERE c.id = prev.id AND c.snapshot_date = d.d)
) k
GROUP BY snapshot_date
UNION ALL
SELECT 'products' AS table_name, snapshot_date,
       count(*) FILTER (WHERE kind = 'new') AS new, count(*) FILTER (WHERE kind = 'returned') AS returned,
       count(*) FILTER (WHERE kind = 'deleted') AS deleted, count(*) FILTER (WHERE kind = 'changed') AS changed,
       count(*) FILTER (WHERE kind = 'moved') AS moved, count(*) FILTER (WHERE kind = 'unchanged') AS unchanged
FROM (
  SELECT cur.snapshot_date,
         CASE
           WHEN prev.id IS NULL AND NOT EXISTS (
             SELECT 1 FROM products e WHERE e.id = cur.id AND e.snapshot_date < d.p) THEN 'new'
           WHEN prev.id IS NULL THEN 'returned'
           WHEN prev.subcategory_id IS DISTINCT FROM cur.subcategory_id THEN 'moved'
           WHEN prev.product_desc IS DISTINCT FROM cur.product_desc THEN 'changed'
           ELSE 'unchanged'
         END AS kind
  FROM products cur
  JOIN (SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
        FROM (SELECT DISTINCT snapshot_date FROM products) x) d ON cur.snapshot_date = d.d
  LEFT JOIN products prev ON prev.id = cur.id AND prev.snapshot_date = d.p
  WHERE d.p IS NOT NULL
  UNION ALL
  SELECT d.d, 'deleted'
  FROM products prev
  JOIN (SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
        FROM (SELECT DISTINCT snapshot_date FROM products) x) d ON prev.snapshot_date = d.p
  WHERE NOT EXISTS (SELECT 1 FROM products c WHERE c.id = prev.id AND c.snapshot_date = d.d)
) k
GROUP BY snapshot_date
UNION ALL
SELECT 'customers' AS table_name, snapshot_date,
       count(*) FILTER (WHERE kind = 'new') AS new, count(*) FILTER (WHERE kind = 'returned') AS returned,
       count(*) FILTER (WHERE kind = 'deleted') AS deleted, count(*) FILTER (WHERE kind = 'changed') AS changed,
       count(*) FILTER (WHERE kind = 'moved') AS moved, count(*) FILTER (WHERE kind = 'unchanged') AS unchanged
FROM (
  SELECT cur.snapshot_date,
         CASE
           WHEN prev.id IS NULL AND NOT EXISTS (
             SELECT 1 FROM customers e WHERE e.id = cur.id AND e.snapshot_date < d.p) THEN 'new'
           WHEN prev.id IS NULL THEN 'returned'
           WHEN false THEN 'moved'
           WHEN prev.customer_first_name IS DISTINCT FROM cur.customer_first_name OR prev.customer_middle_name IS DISTINCT FROM cur.customer_middle_name OR prev.customer_last_name IS DISTINCT FROM cur.customer_last_name OR prev.customer_address IS DISTINCT FROM cur.customer_address THEN 'changed'
           ELSE 'unchanged'
         END AS kind
  FROM customers cur
  JOIN (SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
        FROM (SELECT DISTINCT snapshot_date FROM customers) x) d ON cur.snapshot_date = d.d
  LEFT JOIN customers prev ON prev.id = cur.id AND prev.snapshot_date = d.p
  WHERE d.p IS NOT NULL
  UNION ALL
  SELECT d.d, 'deleted'
  FROM customers prev
  JOIN (SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
        FROM (SELECT DISTINCT snapshot_date FROM customers) x) d ON prev.snapshot_date = d.p
  WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = prev.id AND c.snapshot_date = d.d)
) k
GROUP BY snapshot_date
