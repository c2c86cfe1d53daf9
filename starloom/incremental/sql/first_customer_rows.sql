-- The dimension row with the least key of each customer, its attributes as one list.
SELECT customer_id, customer_key,
    [customer_number, first_name, last_name, country, marital_status, gender, birthdate::VARCHAR, create_date::VARCHAR]
        AS attributes
FROM ${gold_dim_customers} QUALIFY customer_key = min(customer_key) OVER (PARTITION BY customer_id)
