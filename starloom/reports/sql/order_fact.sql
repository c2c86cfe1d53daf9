-- One row per order.
SELECT sls_ord_num AS order_number, min(sls_cust_id) AS customer_id, min(sls_order_dt) AS order_date,
    max(sls_ship_dt) AS last_shipping_date, count(*) AS line_count, count(DISTINCT sls_prd_key) AS product_count,
    coalesce(sum(sls_quantity), 0)::BIGINT AS quantity, coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount,
    count(DISTINCT sls_cust_id) > 1 OR count(DISTINCT sls_order_dt) > 1 AS inconsistent
FROM ${silver_sales} GROUP BY ALL
