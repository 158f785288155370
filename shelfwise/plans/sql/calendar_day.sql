-- One row per day of the years covered by the sales.
WITH b AS (SELECT year(min(transaction_time)) AS y0, year(max(transaction_time)) AS y1 FROM purchases),
m AS (
  SELECT CAST(unnest(generate_series(make_date(CAST(y0 AS BIGINT), 1, 1), make_date(CAST(y1 AS BIGINT), 12, 31),
                                     INTERVAL 1 DAY)) AS DATE) AS d, y0 FROM b
)
SELECT CAST(date_diff('day', make_date(CAST(y0 AS BIGINT), 1, 1), d) + 1 AS BIGINT) AS id,
       CAST(year(d) * 10000 + month(d) * 100 + day(d) AS BIGINT) AS day_ky,
       CAST(year(d) * 100 + month(d) AS BIGINT) AS month_ky,
       CAST(year(d) * 10 + quarter(d) AS BIGINT) AS quarter_ky,
       CAST(year(d) AS BIGINT) AS year_ky,
       CAST(year(d) * 10 + CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS BIGINT) AS half_year_ky,
       CAST(d AS TIMESTAMP) AS day_start_time,
       CAST(d AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND AS day_end_time
FROM m
