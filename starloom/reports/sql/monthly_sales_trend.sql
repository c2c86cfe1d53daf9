-- Sales per month, with a running total and the same month of the year before.
WITH months AS (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(DISTINCT sls_ord_num) AS order_count,
        count(DISTINCT sls_cust_id) AS customer_count, coalesce(sum(sls_quantity), 0)::BIGINT AS quantity,
        coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
    FROM ${silver_sales} WHERE sls_order_dt IS NOT NULL GROUP BY ALL
)
SELECT months.*, (sum(months.sales_amount) OVER (ORDER BY months.order_month))::BIGINT AS running_amount,
    earlier.sales_amount AS prior_year_amount,
    if(earlier.sales_amount > 0, months.sales_amount / earlier.sales_amount - 1, NULL) AS growth
FROM months LEFT JOIN months AS earlier ON earlier.order_month = months.order_month - INTERVAL 1 YEAR
