-- The newest cleaned record of each customer. Nulls sort last.
SELECT *, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS dwh_create_date
FROM ${customer_records}
QUALIFY row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC, cst_key DESC, cst_firstname DESC, cst_lastname DESC, cst_marital_status DESC,
        cst_gndr DESC
) = 1
