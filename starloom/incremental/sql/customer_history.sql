-- One row per change of a customer's attributes.
WITH crm_cust_info AS ${all_customer_records},
    daily AS (
        SELECT *, [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr] AS attributes
        FROM ${customer_records} WHERE cst_create_date IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY cst_id, cst_create_date
            ORDER BY cst_key DESC, cst_firstname DESC, cst_lastname DESC, cst_marital_status DESC, cst_gndr DESC
        ) = 1
    ),
    changes AS (
        SELECT * FROM daily
        QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY cst_id ORDER BY cst_create_date)
    )
SELECT cst_id, (row_number() OVER history)::INTEGER AS version_no, cst_key, cst_firstname, cst_lastname,
    cst_marital_status, cst_gndr, cst_create_date AS valid_from, lead(cst_create_date) OVER history - 1 AS valid_to
FROM changes WINDOW history AS (PARTITION BY cst_id ORDER BY cst_create_date)
