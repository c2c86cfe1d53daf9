-- The exported ids in order, then the delivered ones as they first arrived.
SELECT cst_id AS customer_id, row_number() OVER (ORDER BY first_delivered_at NULLS FIRST, cst_id) AS customer_key,
    first_delivered_at
FROM (
    SELECT cst_id, min(ingestion_timestamp) AS first_delivered_at
    FROM crm_cust_delta ANTI JOIN crm_cust_info USING (cst_id) GROUP BY cst_id
    UNION SELECT cst_id, NULL FROM crm_cust_info
)
WHERE cst_id IS NOT NULL
