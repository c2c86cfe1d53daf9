-- Every raw sales line, followed by its cleansed values.
SELECT *,
    try_strptime(regexp_extract(sls_order_dt::VARCHAR, '^[0-9]{8}$'), '%Y%m%d')::DATE AS order_date,
    try_strptime(regexp_extract(sls_ship_dt::VARCHAR, '^[0-9]{8}$'), '%Y%m%d')::DATE AS shipping_date,
    try_strptime(regexp_extract(sls_due_dt::VARCHAR, '^[0-9]{8}$'), '%Y%m%d')::DATE AS due_date,
    CASE
        WHEN sls_quantity IS NOT NULL AND sls_price IS NOT NULL
            THEN TRY_CAST(sls_quantity * abs(sls_price::BIGINT) AS INTEGER)
        WHEN sls_sales > 0 THEN sls_sales
    END AS amount,
    CASE WHEN sls_price > 0 THEN sls_price::DOUBLE ELSE amount::DOUBLE / nullif(sls_quantity, 0) END AS price
FROM crm_sales_details
