-- Stores named 'online shop' in any letter case.
SELECT id, store_desc FROM stores
WHERE snapshot_date = DATE '2024-01-01' AND upper(store_desc) = upper('online shop')
