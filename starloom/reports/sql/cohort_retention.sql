-- The activity of each monthly cohort of first-time buyers.
WITH lines AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM ${dated_purchases}
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
    coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM lines
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
