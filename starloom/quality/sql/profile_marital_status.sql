-- The marital statuses in silver.
SELECT DISTINCT cst_marital_status FROM ${silver_customers} ORDER BY ALL NULLS FIRST
