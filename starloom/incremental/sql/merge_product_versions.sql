-- Silver products rebuilt from the raw rows that no later delivery has replaced.
WITH delivered AS (
    SELECT * EXCLUDE ingestion_timestamp FROM crm_prd_delta
    WHERE prd_id IS NOT NULL QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY prd_id)
), crm_prd_info AS (
    SELECT * FROM main.crm_prd_info ANTI JOIN delivered USING (prd_id) UNION ALL SELECT * FROM delivered
)
SELECT * EXCLUDE dwh_create_date FROM ${silver_products}
