-- The cleansed lines of each delivered order's latest delivery.
WITH crm_sales_details AS (SELECT * FROM crm_sales_delta)
SELECT * FROM ${silver_sales} QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY sls_ord_num)
