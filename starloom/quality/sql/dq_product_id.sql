-- Null or repeated product version ids.
SELECT prd_id, count(*) AS row_count FROM ${silver_products} GROUP BY ALL HAVING prd_id IS NULL OR count(*) > 1
