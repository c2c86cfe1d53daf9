-- The personal columns of five tables, without what they say of inactive customers. Empty text comes out of a CSV
-- file as null.
WITH crm_cust_info AS (SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) FROM main.crm_cust_info),
    crm_sales_details AS (SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) FROM main.crm_sales_details),
    erp_cust_az12 AS (SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) FROM main.erp_cust_az12),
    erp_loc_a101 AS (SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) FROM main.erp_loc_a101),
    inactive AS (
        SELECT cst_id, cst_key FROM ${silver_customers}
        ANTI JOIN ${silver_sales} ON sls_cust_id = cst_id AND (sls_order_dt < DATE '2022-01-01') IS NOT TRUE
        WHERE cst_create_date < DATE '2022-01-01'
    ),
    numbers AS (
        SELECT cst_key FROM inactive EXCEPT SELECT cst_key FROM ${silver_customers} ANTI JOIN inactive USING (cst_id)
    ),
    stored (layer, table_name, customer_id, customer_number, first_name, last_name, birthdate, erp_number) AS (
        SELECT 'gold', 'dim_customers', customer_id, customer_number, first_name, last_name, birthdate, NULL::VARCHAR
        FROM ${gold_dim_customers}
        UNION ALL
        SELECT 'bronze', 'crm_cust_info', cst_id, cst_key, cst_firstname, cst_lastname, NULL, NULL FROM crm_cust_info
        UNION ALL
        SELECT 'silver', 'crm_cust_info', cst_id, cst_key, cst_firstname, cst_lastname, NULL, NULL
        FROM ${silver_customers}
        UNION ALL
        SELECT 'bronze', 'erp_cust_az12', NULL, cid, NULL, NULL, bdate, if(starts_with(cid, 'NAS'), cid[4:102], cid)
        FROM erp_cust_az12
        UNION ALL
        SELECT 'silver', 'erp_cust_az12', NULL, cid, NULL, NULL, bdate, cid FROM ${silver_demographics}
    )
SELECT layer, table_name, customer_id, customer_number, if(erased, NULL, first_name) AS first_name,
    if(erased, NULL, last_name) AS last_name, if(erased, NULL, birthdate) AS birthdate
FROM (
    SELECT *, customer_id IN (SELECT cst_id FROM inactive) OR erp_number IN (SELECT cst_key FROM numbers) AS erased
    FROM stored
)
