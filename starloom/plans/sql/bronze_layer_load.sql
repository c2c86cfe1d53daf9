-- Rows and nulls of every source column of the bronze tables.
WITH counted AS (
    SELECT 'crm_cust_info' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM ${parsed_customers}
    UNION ALL BY NAME
    SELECT 'crm_prd_info' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM ${parsed_products}
    UNION ALL BY NAME
    SELECT 'crm_sales_details' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM ${parsed_sales}
    UNION ALL BY NAME
    SELECT 'erp_cust_az12' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM ${parsed_demographics}
    UNION ALL BY NAME
    SELECT 'erp_loc_a101' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM ${parsed_locations}
    UNION ALL BY NAME
    SELECT 'erp_px_cat_g1v2' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM ${parsed_categories}
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled)
