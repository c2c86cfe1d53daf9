-- The count and the verdict of each silver check.
SELECT 'silver' AS layer, check_name, violations, violations = 0 AS passed
FROM (
    SELECT 'customer_id' AS check_name, count(*) AS violations FROM ${dq_customer_id} WHERE layer = 'silver'
    UNION ALL SELECT 'customer_spaces', count(*) FROM ${dq_customer_spaces}
    UNION ALL SELECT 'product_id', count(*) FROM ${dq_product_id}
    UNION ALL SELECT 'product_spaces', count(*) FROM ${dq_product_spaces}
    UNION ALL SELECT 'product_cost', count(*) FROM ${dq_product_cost}
    UNION ALL SELECT 'product_dates', count(*) FROM ${dq_product_dates}
    UNION ALL SELECT 'sales_dates', count(*) FROM ${dq_sales_dates}
    UNION ALL SELECT 'sales_amounts', count(*) FROM ${dq_sales_amounts}
    UNION ALL SELECT 'birthdates', count(*) FROM ${dq_birthdates}
    UNION ALL SELECT 'category_spaces', count(*) FROM ${dq_category_spaces}
)
