-- The lines whose customer or product the export lacks, and when deliveries completed them.
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_sales, customer_status, product_status,
    if('missing' IN (customer_status, product_status), NULL, greatest(
        if(customer_status = 'late', customer_arrival, NULL), if(product_status = 'late', product_arrival, NULL)
    )) AS released_at
FROM (
    SELECT *,
        CASE
            WHEN sls_cust_id IN (SELECT cst_id FROM ${silver_customers}) THEN 'known'
            WHEN customer_arrival IS NOT NULL THEN 'late' ELSE 'missing'
        END AS customer_status,
        CASE
            WHEN sls_prd_key IN (SELECT prd_key FROM ${silver_products}) THEN 'known'
            WHEN product_arrival IS NOT NULL THEN 'late' ELSE 'missing'
        END AS product_status
    FROM ${silver_sales}
    LEFT JOIN (
        SELECT cst_id AS sls_cust_id, min(ingestion_timestamp) AS customer_arrival FROM crm_cust_delta GROUP BY ALL
    ) USING (sls_cust_id)
    LEFT JOIN (
        SELECT prd_key[7:106] AS sls_prd_key, min(ingestion_timestamp) AS product_arrival
        FROM crm_prd_delta GROUP BY ALL
    ) USING (sls_prd_key)
)
WHERE customer_status <> 'known' OR product_status <> 'known'
