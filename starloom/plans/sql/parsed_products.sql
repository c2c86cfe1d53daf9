-- The source columns of the bronze product table.
SELECT ids[1] AS prd_id, texts[2] AS prd_key, texts[3] AS prd_nm, integers[4] AS prd_cost, texts[5] AS prd_line,
    dates[6] AS prd_start_dt, dates[7] AS prd_end_dt
FROM ${csv_values} WHERE feed = 'crm_prd_info'
