-- The cleansed sales lines that have an order number.
SELECT * EXCLUDE (order_date, shipping_date, due_date, amount, price) REPLACE (
        order_date AS sls_order_dt, shipping_date AS sls_ship_dt, due_date AS sls_due_dt, amount AS sls_sales,
        price AS sls_price
    ),
    TIMESTAMPTZ '2025-01-01 00:00:00+00' AS dwh_create_date
FROM ${repaired_sales} WHERE sls_ord_num IS NOT NULL
