-- Each sales line with the product version of its order date.
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_quantity, sls_sales, prd_id, prd_start_dt, prd_cost,
    sls_sales - sls_quantity::BIGINT * prd_cost AS margin
FROM ${silver_sales}
LEFT JOIN ${silver_products}
    ON prd_key = sls_prd_key AND sls_order_dt BETWEEN prd_start_dt AND coalesce(prd_end_dt, DATE 'infinity')
