-- Repeated lookup keys and the sales lines that reach them.
WITH sales AS ${silver_sales},
    current_products AS (SELECT * FROM ${silver_products} WHERE prd_end_dt IS NULL),
    buyers AS (SELECT cst_key FROM sales JOIN ${silver_customers} ON cst_id = sls_cust_id),
    listed AS (
        SELECT 'demographics' AS lookup_name, cid AS lookup_key FROM ${silver_demographics}
        UNION ALL SELECT 'locations', cid FROM ${silver_locations}
        UNION ALL SELECT 'categories', id FROM ${silver_categories}
        UNION ALL SELECT 'products', prd_key FROM current_products
    ),
    reached AS (
        SELECT 'demographics' AS lookup_name, cst_key AS lookup_key FROM buyers
        UNION ALL SELECT 'locations', cst_key FROM buyers
        UNION ALL SELECT 'products', sls_prd_key FROM sales
        UNION ALL SELECT 'categories', cat_id
        FROM sales JOIN (SELECT DISTINCT prd_key, cat_id FROM current_products) ON prd_key = sls_prd_key
    )
SELECT lookup_name, lookup_key, row_count, coalesce(line_count, 0) AS affected_lines
FROM (SELECT *, count(*) AS row_count FROM listed GROUP BY ALL)
LEFT JOIN (SELECT *, count(*) AS line_count FROM reached GROUP BY ALL) USING (lookup_name, lookup_key)
WHERE lookup_key IS NOT NULL AND row_count > 1
