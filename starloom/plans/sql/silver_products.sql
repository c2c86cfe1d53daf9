-- Every product version, valid until the day before the next version of its product number.
WITH versions AS (
    SELECT prd_id, prd_key[7:106] AS prd_key, prd_nm, coalesce(prd_cost, 0) AS prd_cost,
        CASE upper(trim(prd_line, ' '))
            WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'T' THEN 'Touring' WHEN 'S' THEN 'Other Sales'
            ELSE 'n/a'
        END AS prd_line,
        prd_start_dt, replace(prd_key[1:5], '-', '_') AS cat_id
    FROM crm_prd_info
)
SELECT * EXCLUDE cat_id,
    lead(prd_start_dt) OVER (
        PARTITION BY prd_key
        ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST, prd_cost, prd_line, cat_id
    ) - 1 AS prd_end_dt,
    cat_id, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS dwh_create_date
FROM versions
