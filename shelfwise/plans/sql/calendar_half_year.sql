-- One row per half-year covered by the sales.
WITH b AS (SELECT year(min(transaction_time)) AS y0, year(max(transaction_time)) AS y1 FROM purchases)
SELECT CAST((y - y0) * 2 + h AS BIGINT) AS id, CAST(y * 10 + h AS BIGINT) AS half_year_ky, CAST(y AS BIGINT) AS year_ky,
       make_date(CAST(y AS BIGINT), CAST(6 * h - 5 AS BIGINT), 1) AS half_year_start_date,
       last_day(make_date(CAST(y AS BIGINT), CAST(6 * h AS BIGINT), 1)) AS half_year_end_date,
       'Y' AS open_close_cd, TIMESTAMP '2024-01-01 00:00:00' AS row_insrt_tms,
       TIMESTAMP '2024-01-01 00:00:00' AS row_updt_tms
FROM b, range(CAST(y0 AS BIGINT), CAST(y1 AS BIGINT) + 1) r(y), range(1, 3) hh(h)
