-- Whether a customer's attributes changed between the November and December snapshots.
SELECT o.id,
       NOT (o.customer_first_name IS NOT DISTINCT FROM n.customer_first_name
            AND o.customer_middle_name IS NOT DISTINCT FROM n.customer_middle_name
            AND o.customer_last_name IS NOT DISTINCT FROM n.customer_last_name
            AND o.customer_address IS NOT DISTINCT FROM n.customer_address) AS changed
FROM (SELECT * FROM customers WHERE snapshot_date = DATE '2023-11-01') o
JOIN (SELECT * FROM customers WHERE snapshot_date = DATE '2023-12-01') n ON o.id = n.id
