-- The customer dimension.
SELECT row_number() OVER (ORDER BY customer_id, country NULLS FIRST, gender, birthdate NULLS FIRST) AS customer_key, *
FROM (
    SELECT cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS first_name, cst_lastname AS last_name,
        cntry AS country, cst_marital_status AS marital_status,
        coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender, bdate AS birthdate, cst_create_date AS create_date
    FROM ${silver_customers}
    LEFT JOIN ${silver_demographics} AS demographics ON demographics.cid = cst_key
    LEFT JOIN ${silver_locations} AS locations ON locations.cid = cst_key
)
