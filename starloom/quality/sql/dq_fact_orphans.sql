-- The orphans of a freshly built star, which are the fact rows with a null key.
SELECT product_key, customer_key, * EXCLUDE (product_key, customer_key)
FROM ${gold_fact_sales} WHERE product_key IS NULL OR customer_key IS NULL
