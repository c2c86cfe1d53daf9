-- The distinct products of each order.
SELECT DISTINCT sls_ord_num AS basket, sls_prd_key AS product FROM ${silver_sales} WHERE sls_prd_key IS NOT NULL
