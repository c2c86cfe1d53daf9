-- The ERP's demographics under the CRM's customer numbers.
SELECT if(starts_with(cid, 'NAS'), cid[4:102], cid) AS cid,
    if(bdate <= DATE '2025-01-01', bdate, NULL) AS bdate,
    CASE
        WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
        WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
        ELSE 'n/a'
    END AS gen,
    TIMESTAMPTZ '2025-01-01 00:00:00+00' AS dwh_create_date
FROM erp_cust_az12
