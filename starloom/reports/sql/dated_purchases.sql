-- The silver sales lines that have a buyer and a date.
SELECT * RENAME (sls_cust_id AS customer_id, sls_order_dt AS order_date)
FROM ${silver_sales} WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
