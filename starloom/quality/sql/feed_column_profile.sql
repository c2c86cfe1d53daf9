-- The profile of every raw column. Numbers are ordered by value; text and ISO dates by their characters.
WITH cells AS (
    SELECT 'crm_cust_info' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_cust_info)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'crm_prd_info', * FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_prd_info)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'crm_sales_details', * FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_sales_details)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp_cust_az12', * FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_cust_az12)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp_loc_a101', * FROM erp_loc_a101
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp_px_cat_g1v2', * FROM erp_px_cat_g1v2
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), ordered AS (
    SELECT *, if(regexp_matches(column_name, '_(id|cost|sales|quantity|price)$|^sls_.*_dt$'),
        TRY_CAST(cell AS BIGINT), NULL) AS number
    FROM (SELECT feed AS table_name, unnest(names) AS column_name FROM ${feed_layouts})
    LEFT JOIN (SELECT *, 1 AS present FROM cells) USING (table_name, column_name)
)
SELECT table_name, column_name, count(present) AS row_count, count(present) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, count(*) FILTER (regexp_matches(cell, '^ | $')) AS padded_count,
    coalesce(min(number)::VARCHAR, min(cell)) AS min_value, coalesce(max(number)::VARCHAR, max(cell)) AS max_value,
    max(length(cell))::INTEGER AS max_length
FROM ordered GROUP BY ALL
