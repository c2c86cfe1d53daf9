-- The source columns of the bronze demographics table.
SELECT texts[1] AS cid, dates[2] AS bdate, texts[3] AS gen FROM ${csv_values} WHERE feed = 'erp_cust_az12'
