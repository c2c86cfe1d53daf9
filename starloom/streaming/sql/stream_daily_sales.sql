-- Daily totals over the latest delivery of each order.
SELECT sls_order_dt AS order_date, count(DISTINCT sls_ord_num) AS order_count, count(*) AS line_count,
    coalesce(sum(sls_quantity), 0)::BIGINT AS quantity, coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM ${latest_delivered_sales} GROUP BY ALL
