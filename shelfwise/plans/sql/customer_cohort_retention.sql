WITH first_sent AS (
    SELECT * FROM purchases WHERE extracted_at < TIMESTAMP '2024-01-02'
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY extracted_at, store_id NULLS FIRST, product_id NULLS FIRST, customer_id NULLS FIRST,
            transaction_time NULLS FIRST, quantity NULLS FIRST, amount NULLS FIRST, discount NULLS FIRST) = 1
), sales AS (
    SELECT customer_id, coalesce(amount, 0) AS amount, date_trunc('month', transaction_time) AS month,
        min(date_trunc('month', transaction_time)) OVER (PARTITION BY customer_id) AS cohort
    FROM first_sent WHERE customer_id IS NOT NULL AND transaction_time IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY cohort
)
SELECT (year(cohort) * 100 + month(cohort))::INT AS cohort_month,
    date_diff('month', cohort, month)::INT AS months_since, any_value(cohort_size) AS cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) / any_value(cohort_size) AS retention, sum(amount)::DECIMAL(30,2) AS total_amt
FROM sales JOIN sizes USING (cohort)
GROUP BY cohort, month
