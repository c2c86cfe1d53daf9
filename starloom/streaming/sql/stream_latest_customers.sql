-- The winning record of each delivered customer.
WITH crm_cust_info AS (
    SELECT * EXCLUDE ingestion_timestamp, count(*) OVER account AS record_count,
        max(ingestion_timestamp) OVER account AS last_delivered_at
    FROM crm_cust_delta WINDOW account AS (PARTITION BY cst_id)
)
SELECT * EXCLUDE dwh_create_date FROM ${silver_customers}
