-- Each fact row with the attributes of its customer and its product.
SELECT *
FROM ${gold_fact_sales}
LEFT JOIN ${gold_dim_customers} USING (customer_key)
LEFT JOIN ${gold_dim_products} USING (product_key)
