-- The exported and the delivered raw customer records.
SELECT * FROM main.crm_cust_info UNION ALL SELECT * EXCLUDE ingestion_timestamp FROM crm_cust_delta
