-- Customer change events between consecutive snapshot dates.
WITH dates AS (
  SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
  FROM (SELECT DISTINCT snapshot_date FROM customers) t
),
cur AS (
  SELECT c.*, dates.p FROM customers c JOIN dates ON c.snapshot_date = dates.d WHERE dates.p IS NOT NULL
),
events AS (
  SELECT cur.id, cur.snapshot_date,
         CASE
           WHEN prev.id IS NULL AND NOT EXISTS (
             SELECT 1 FROM customers e WHERE e.id = cur.id AND e.snapshot_date < cur.p) THEN 'new'
           WHEN prev.id IS NULL THEN 'returned'
           WHEN NOT (prev.customer_first_name IS NOT DISTINCT FROM cur.customer_first_name
                 AND prev.customer_middle_name IS NOT DISTINCT FROM cur.customer_middle_name
                 AND prev.customer_last_name IS NOT DISTINCT FROM cur.customer_last_name
                 AND prev.customer_address IS NOT DISTINCT FROM cur.customer_address) THEN 'changed'
         END AS change_type
  FROM cur LEFT JOIN customers prev ON prev.id = cur.id AND prev.snapshot_date = cur.p
),
deleted AS (
  SELECT prev.id, dates.d AS snapshot_date, 'deleted' AS change_type
  FROM customers prev JOIN dates ON prev.snapshot_date = dates.p
  WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = prev.id AND c.snapshot_date = dates.d)
)
SELECT * FROM events WHERE change_type IS NOT NULL
UNION ALL
SELECT * FROM deleted
