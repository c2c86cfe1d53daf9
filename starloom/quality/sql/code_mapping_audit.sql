-- Each raw code, what it is decoded to and how often it occurs.
SELECT *, count(*) AS row_count
FROM (
    WITH crm_cust_info AS (
        SELECT * REPLACE (0 AS cst_id), cst_marital_status AS raw_status, cst_gndr AS raw_gender FROM main.crm_cust_info
    )
    SELECT 'cst_marital_status' AS column_name, raw_status AS raw_value, cst_marital_status AS clean_value
    FROM ${customer_records}
    UNION ALL SELECT 'cst_gndr', raw_gender, cst_gndr FROM ${customer_records}
    UNION ALL SELECT 'prd_line', prd_line, coalesce(
        MAP {'M': 'Mountain', 'R': 'Road', 'T': 'Touring', 'S': 'Other Sales'}[upper(trim(prd_line, ' '))], 'n/a'
    ) FROM crm_prd_info
    UNION ALL SELECT 'gen', given.gen, clean.gen
    FROM erp_cust_az12 AS given POSITIONAL JOIN ${silver_demographics} AS clean
    UNION ALL SELECT 'cntry', given.cntry, clean.cntry
    FROM erp_loc_a101 AS given POSITIONAL JOIN ${silver_locations} AS clean
)
GROUP BY ALL
