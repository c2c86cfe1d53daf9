-- The count and the verdict of each gold check.
SELECT 'gold' AS layer, check_name, violations, violations = 0 AS passed
FROM (
    SELECT 'customer_key' AS check_name, count(*) AS violations FROM ${dq_customer_key}
    UNION ALL SELECT 'product_key', count(*) FROM ${dq_product_key}
    UNION ALL SELECT 'fact_orphans', count(*) FROM ${dq_fact_orphans}
)
