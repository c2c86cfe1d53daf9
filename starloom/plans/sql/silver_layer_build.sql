-- Rows before and after cleansing, and the nulls of every silver column.
WITH counted AS (
    SELECT 'crm_cust_info' AS table_name, count(*) AS silver_rows, count(COLUMNS(*)) FROM ${silver_customers}
    UNION ALL BY NAME
    SELECT 'crm_prd_info' AS table_name, count(*) AS silver_rows, count(COLUMNS(*)) FROM ${silver_products}
    UNION ALL BY NAME
    SELECT 'crm_sales_details' AS table_name, count(*) AS silver_rows, count(COLUMNS(*)) FROM ${silver_sales}
    UNION ALL BY NAME
    SELECT 'erp_cust_az12' AS table_name, count(*) AS silver_rows, count(COLUMNS(*)) FROM ${silver_demographics}
    UNION ALL BY NAME
    SELECT 'erp_loc_a101' AS table_name, count(*) AS silver_rows, count(COLUMNS(*)) FROM ${silver_locations}
    UNION ALL BY NAME
    SELECT 'erp_px_cat_g1v2' AS table_name, count(*) AS silver_rows, count(COLUMNS(*)) FROM ${silver_categories}
)
SELECT table_name, column_name, row_count AS bronze_rows, silver_rows, silver_rows - filled AS null_count
FROM (
    UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, silver_rows, dwh_create_date)) INTO NAME column_name VALUE filled
)
JOIN ${feed_row_counts} USING (table_name)
