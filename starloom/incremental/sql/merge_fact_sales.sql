-- The merged sales lines, matched with dimensions that only gained members, numbered as they arrived.
WITH known_customers AS ${gold_dim_customers}, known_products AS ${gold_dim_products},
    customers AS (
        SELECT customer_key, customer_id FROM known_customers
        UNION ALL
        SELECT (SELECT count(*) FROM known_customers) + row_number() OVER (ORDER BY min(ingestion_timestamp), cst_id),
            cst_id
        FROM crm_cust_delta ANTI JOIN known_customers ON customer_id = cst_id WHERE cst_id IS NOT NULL GROUP BY cst_id
    ),
    products AS (
        SELECT product_key, product_number FROM known_products
        UNION ALL
        SELECT (SELECT count(*) FROM known_products) + row_number() OVER (ORDER BY min(ingestion_timestamp), number),
            number
        FROM (SELECT prd_key[7:106] AS number, ingestion_timestamp FROM crm_prd_delta)
        ANTI JOIN known_products ON product_number = number WHERE number IS NOT NULL GROUP BY number
    )
SELECT sls_ord_num AS order_number, product_key, customer_key, sls_order_dt AS order_date,
    sls_ship_dt AS shipping_date, sls_due_dt AS due_date, sls_sales AS sales_amount, sls_quantity AS quantity,
    sls_price AS price, customer_id, product_number, delivered_at
FROM ${merge_sales_orders}
LEFT JOIN products ON product_number = sls_prd_key
LEFT JOIN customers ON customer_id = sls_cust_id
