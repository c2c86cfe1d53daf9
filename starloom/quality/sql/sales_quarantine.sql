-- The raw sales lines that fail a check, with the reasons.
SELECT *
FROM (
    SELECT COLUMNS('^sls_'), concat_ws(',',
        if(sls_ord_num IS NULL, 'no_order_number', NULL),
        if(bad_dates, 'bad_dates', NULL),
        if(bad_amounts, 'bad_amounts', NULL),
        if(sls_cust_id IN (SELECT cst_id FROM ${silver_customers}), NULL, 'unknown_customer'),
        if(sls_prd_key IN (SELECT prd_key FROM ${silver_products}), NULL, 'unknown_product')
    ) AS reasons
    FROM ${judged_sales}
)
WHERE reasons <> ''
