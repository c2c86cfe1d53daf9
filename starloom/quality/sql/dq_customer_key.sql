-- Repeated customer keys.
SELECT customer_key, count(*) AS row_count FROM ${gold_dim_customers} GROUP BY ALL HAVING count(*) > 1
