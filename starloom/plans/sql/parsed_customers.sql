-- The source columns of the bronze customer table.
SELECT ids[1] AS cst_id, texts[2] AS cst_key, texts[3] AS cst_firstname, texts[4] AS cst_lastname,
    texts[5] AS cst_marital_status, texts[6] AS cst_gndr, dates[7] AS cst_create_date
FROM ${csv_values} WHERE feed = 'crm_cust_info'
