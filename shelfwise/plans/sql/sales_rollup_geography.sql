-- Sales totals over every prefix of (country, region, store) x (year, quarter).
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at, store_id NULLS FIRST, product_id NULLS FIRST, customer_id NULLS FIRST, transaction_time NULLS FIRST, quantity NULLS FIRST, amount NULLS FIRST, discount NULLS FIRST) AS rn
    FROM purchases WHERE extracted_at < TIMESTAMP '2024-01-02 00:00:00') t
  WHERE rn = 1
),
w AS (
  SELECT co.id AS country_id, rg.id AS region_id, st.id AS store_id,
         CAST(year(s.transaction_time) AS INTEGER) AS year, CAST(quarter(s.transaction_time) AS INTEGER) AS quarter,
         s.quantity, s.amount, s.discount
  FROM s
  JOIN (SELECT * FROM stores WHERE snapshot_date = DATE '2024-01-01') st ON s.store_id = st.id
  JOIN (SELECT * FROM regions WHERE snapshot_date = DATE '2024-01-01') rg ON st.region_id = rg.id
  JOIN (SELECT * FROM countries WHERE snapshot_date = DATE '2024-01-01') co ON rg.country_id = co.id
)
SELECT country_id, region_id, store_id, year, quarter,
       CAST(3 - grouping(country_id) - grouping(region_id) - grouping(store_id) AS INTEGER) AS geo_level,
       CAST(2 - grouping(year) - grouping(quarter) AS INTEGER) AS time_level,
       count(*) AS sales, CAST(sum(quantity) AS BIGINT) AS total_qty,
       CAST(sum(amount) AS DECIMAL(30,2)) AS total_amt, CAST(sum(discount) AS DECIMAL(30,2)) AS total_dscnt
FROM w
GROUP BY GROUPING SETS (
  (country_id, region_id, store_id, year, quarter), (country_id, region_id, store_id, year), (country_id, region_id, store_id),
  (country_id, region_id, year, quarter), (country_id, region_id, year), (country_id, region_id),
  (country_id, year, quarter), (country_id, year), (country_id),
  (year, quarter), (year), ())
