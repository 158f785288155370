-- Sales first extracted more than a day after the sale.
WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at, store_id NULLS FIRST, product_id NULLS FIRST, customer_id NULLS FIRST, transaction_time NULLS FIRST, quantity NULLS FIRST, amount NULLS FIRST, discount NULLS FIRST) AS rn FROM purchases) t
  WHERE rn = 1
)
SELECT id, store_id, transaction_time, extracted_at AS first_extracted_at,
       CAST(date_diff('day', CAST(transaction_time AS DATE), CAST(extracted_at AS DATE)) AS INTEGER) AS delay_days,
       CAST((SELECT count(*) FROM (VALUES (DATE '2023-10-01'), (DATE '2023-11-01'), (DATE '2023-12-01'),
                                          (DATE '2024-01-01')) v(d)
             WHERE v.d >= CAST(f.transaction_time AS DATE) AND v.d < CAST(f.extracted_at AS DATE)) AS INTEGER)
         AS missed_snapshots
FROM f
WHERE date_diff('day', CAST(transaction_time AS DATE), CAST(extracted_at AS DATE)) > 1
