-- The keys that hold at least 1 percent of the raw sales lines.
SELECT column_name, key_value, count(*) AS estimated_rows, any_value(total_rows) AS total_rows
FROM (
    UNPIVOT (
        SELECT sls_cust_id::VARCHAR AS sls_cust_id, sls_prd_key, sls_ord_num, count(*) OVER () AS total_rows
        FROM crm_sales_details
    ) ON sls_cust_id, sls_prd_key, sls_ord_num INTO NAME column_name VALUE key_value
)
GROUP BY column_name, key_value HAVING count(*) * 100 >= any_value(total_rows)
