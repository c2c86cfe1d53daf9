-- The product lines in silver.
SELECT DISTINCT prd_line FROM ${silver_products} ORDER BY ALL NULLS FIRST
