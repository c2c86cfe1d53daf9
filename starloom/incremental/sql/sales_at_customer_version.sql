-- Each sales line with its buyer's version of the order date.
SELECT sls_ord_num, sls_cust_id, sls_order_dt, sls_sales, version_no, cst_marital_status, cst_gndr, valid_from, valid_to
FROM ${silver_sales}
LEFT JOIN ${customer_history}
    ON cst_id = sls_cust_id AND sls_order_dt BETWEEN valid_from AND coalesce(valid_to, DATE 'infinity')
