-- One row per month of the years covered by the sales.
WITH b AS (SELECT year(min(transaction_time)) AS y0, year(max(transaction_time)) AS y1 FROM purchases),
m AS (
  SELECT unnest(generate_series(make_date(CAST(y0 AS BIGINT), 1, 1), make_date(CAST(y1 AS BIGINT), 12, 1),
                                INTERVAL 1 MONTH)) AS d, y0 FROM b
)
SELECT CAST((year(d) - y0) * 12 + month(d) AS BIGINT) AS id,
       CAST(year(d) * 100 + month(d) AS BIGINT) AS month_ky,
       CAST(year(d) * 10 + quarter(d) AS BIGINT) AS quarter_ky,
       CAST(year(d) AS BIGINT) AS year_ky,
       CAST(year(d) * 10 + CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS BIGINT) AS half_year_ky,
       CAST(d AS DATE) AS month_start_date, last_day(CAST(d AS DATE)) AS month_end_date
FROM m
