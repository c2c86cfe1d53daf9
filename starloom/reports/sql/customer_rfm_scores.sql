-- Each buyer's three measures, scored by the share of buyers who do strictly worse.
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY sales_amount) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM (
    SELECT customer_id, (DATE '2025-01-01' - max(order_date))::INTEGER AS recency_days,
        count(DISTINCT sls_ord_num) AS order_count, coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
    FROM ${dated_purchases} WHERE order_date <= DATE '2025-01-01' GROUP BY ALL
)
