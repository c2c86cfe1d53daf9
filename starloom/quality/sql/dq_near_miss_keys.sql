-- The unmatched keys that have the letters and digits of exactly one key of their lookup.
WITH used AS (
    SELECT unnest(['demographics', 'locations']) AS lookup_name, cst_key AS lookup_key FROM ${silver_customers}
    UNION ALL SELECT 'categories', cat_id FROM ${silver_products}
    UNION ALL SELECT 'products', sls_prd_key FROM ${silver_sales}
), listed AS (
    SELECT 'demographics' AS lookup_name, cid AS lookup_key FROM ${silver_demographics}
    UNION SELECT 'locations', cid FROM ${silver_locations}
    UNION SELECT 'categories', id FROM ${silver_categories}
    UNION SELECT 'products', prd_key FROM ${silver_products}
), missed AS (
    SELECT *, count(*) AS row_count FROM used ANTI JOIN listed USING (lookup_name, lookup_key) GROUP BY ALL
)
SELECT missed.lookup_name, missed.lookup_key, min(listed.lookup_key) AS suggested_key, row_count
FROM missed JOIN listed ON missed.lookup_name = listed.lookup_name
    AND upper(regexp_replace(missed.lookup_key, '[^\pL\pN]', '', 'g'))
        = nullif(upper(regexp_replace(listed.lookup_key, '[^\pL\pN]', '', 'g')), '')
GROUP BY ALL HAVING count(*) = 1
