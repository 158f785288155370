-- One row per year covered by the sales.
WITH b AS (SELECT year(min(transaction_time)) AS y0, year(max(transaction_time)) AS y1 FROM purchases)
SELECT CAST(y - y0 + 1 AS BIGINT) AS id, CAST(y AS BIGINT) AS year_ky,
       make_date(CAST(y AS BIGINT), 1, 1) AS year_start_date, make_date(CAST(y AS BIGINT), 12, 31) AS year_end_date,
       'Y' AS open_close_cd, TIMESTAMP '2024-01-01 00:00:00' AS row_insrt_tms,
       TIMESTAMP '2024-01-01 00:00:00' AS row_updt_tms
FROM b, range(CAST(y0 AS BIGINT), CAST(y1 AS BIGINT) + 1) r(y)
