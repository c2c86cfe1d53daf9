-- Silver customers rebuilt from all records, each compared with the table from the export alone.
SELECT merged.* EXCLUDE dwh_create_date,
    CASE
        WHEN stored.cst_id IS NULL THEN 'inserted' WHEN stored IS DISTINCT FROM merged THEN 'updated' ELSE 'unchanged'
    END AS change_type
FROM (WITH crm_cust_info AS ${all_customer_records} SELECT * FROM ${silver_customers}) AS merged
LEFT JOIN ${silver_customers} AS stored ON stored.cst_id = merged.cst_id
