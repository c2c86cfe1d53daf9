-- Silver sales with each delivered order replaced as a whole.
WITH delivered AS ${latest_delivered_sales}
SELECT COLUMNS('^sls_'), date_trunc('month', sls_order_dt)::DATE AS order_month, ingestion_timestamp AS delivered_at
FROM (
    SELECT * FROM ${silver_sales} ANTI JOIN delivered USING (sls_ord_num) UNION ALL BY NAME SELECT * FROM delivered
)
