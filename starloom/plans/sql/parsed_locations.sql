-- The source columns of the bronze location table.
SELECT texts[1] AS cid, texts[2] AS cntry FROM ${csv_values} WHERE feed = 'erp_loc_a101'
