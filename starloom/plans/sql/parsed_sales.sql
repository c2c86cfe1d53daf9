-- The source columns of the bronze sales table.
SELECT texts[1] AS sls_ord_num, texts[2] AS sls_prd_key, ids[3] AS sls_cust_id, integers[4] AS sls_order_dt,
    integers[5] AS sls_ship_dt, integers[6] AS sls_due_dt, integers[7] AS sls_sales, integers[8] AS sls_quantity,
    integers[9] AS sls_price
FROM ${csv_values} WHERE feed = 'crm_sales_details'
