-- The ERP's countries under the CRM's customer numbers.
SELECT replace(cid, '-', '') AS cid,
    CASE coalesce(trim(cntry, ' '), '')
        WHEN 'DE' THEN 'Germany' WHEN 'US' THEN 'United States' WHEN 'USA' THEN 'United States' WHEN '' THEN 'n/a'
        ELSE trim(cntry, ' ')
    END AS cntry,
    TIMESTAMPTZ '2025-01-01 00:00:00+00' AS dwh_create_date
FROM erp_loc_a101
