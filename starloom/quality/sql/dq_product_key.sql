-- Repeated product keys.
SELECT product_key, count(*) AS row_count FROM ${gold_dim_products} GROUP BY ALL HAVING count(*) > 1
