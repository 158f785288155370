-- Each named sale with the customer's row from the snapshot in effect on the sale date.
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at, store_id NULLS FIRST, product_id NULLS FIRST, customer_id NULLS FIRST, transaction_time NULLS FIRST, quantity NULLS FIRST, amount NULLS FIRST, discount NULLS FIRST) AS rn
    FROM purchases WHERE extracted_at < TIMESTAMP '2024-01-02 00:00:00') t
  WHERE rn = 1 AND customer_id IS NOT NULL
),
pick AS (
  SELECT s.id, s.customer_id,
         coalesce(max(c.snapshot_date) FILTER (WHERE c.snapshot_date <= CAST(s.transaction_time AS DATE)),
                  min(c.snapshot_date)) AS snapshot_date
  FROM s LEFT JOIN customers c ON c.id = s.customer_id
  GROUP BY s.id, s.customer_id
)
SELECT pick.id, pick.customer_id, pick.snapshot_date, c.customer_first_name, c.customer_middle_name,
       c.customer_last_name, c.customer_address
FROM pick LEFT JOIN customers c ON c.id = pick.customer_id AND c.snapshot_date = pick.snapshot_date
