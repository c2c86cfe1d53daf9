-- The sales of a star that is built from the archived files.
WITH crm_cust_info AS ${parsed_customers},
    crm_prd_info AS ${parsed_products},
    crm_sales_details AS ${parsed_sales},
    erp_cust_az12 AS ${parsed_demographics},
    erp_loc_a101 AS ${parsed_locations},
    erp_px_cat_g1v2 AS ${parsed_categories}
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price,
    customer_id, country, gender, product_number, category
FROM ${gold_layer_build}
