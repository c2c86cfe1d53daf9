-- The source columns of the bronze category table.
SELECT texts[1] AS id, texts[2] AS cat, texts[3] AS subcat, texts[4] AS maintenance
FROM ${csv_values} WHERE feed = 'erp_px_cat_g1v2'
