-- The rows of each of the 15 tables. Empty text comes out of a CSV file as null.
WITH crm_cust_info AS (SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) FROM main.crm_cust_info),
    crm_prd_info AS (SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) FROM main.crm_prd_info),
    crm_sales_details AS (SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) FROM main.crm_sales_details),
    erp_cust_az12 AS (SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) FROM main.erp_cust_az12),
    erp_loc_a101 AS (SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) FROM main.erp_loc_a101),
    erp_px_cat_g1v2 AS (SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) FROM main.erp_px_cat_g1v2)
SELECT 'bronze' AS layer, * FROM ${feed_row_counts}
UNION ALL SELECT 'silver', 'crm_cust_info', count(*) FROM ${silver_customers}
UNION ALL SELECT 'silver', 'crm_prd_info', count(*) FROM ${silver_products}
UNION ALL SELECT 'silver', 'crm_sales_details', count(*) FROM ${silver_sales}
UNION ALL SELECT 'silver', 'erp_cust_az12', count(*) FROM ${silver_demographics}
UNION ALL SELECT 'silver', 'erp_loc_a101', count(*) FROM ${silver_locations}
UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', count(*) FROM ${silver_categories}
UNION ALL SELECT 'gold', 'dim_customers', count(*) FROM ${gold_dim_customers}
UNION ALL SELECT 'gold', 'dim_products', count(*) FROM ${gold_dim_products}
UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM ${gold_fact_sales}
