-- Each delivered version of an order, less the version before it.
WITH delivered AS (WITH crm_sales_details AS (SELECT * FROM crm_sales_delta) SELECT * FROM ${silver_sales}),
    lines AS (
        SELECT *, dense_rank() OVER (PARTITION BY sls_ord_num ORDER BY ingestion_timestamp NULLS FIRST) AS version
        FROM (SELECT * FROM ${silver_sales} UNION ALL BY NAME SELECT * FROM delivered)
    ),
    versions AS (
        SELECT DISTINCT sls_ord_num AS order_number, version AS new_version, ingestion_timestamp AS delivered_at
        FROM lines WHERE ingestion_timestamp IS NOT NULL
    )
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price,
    delivered_at, sum(if(version = new_version, 1, -1))::BIGINT AS line_change
FROM versions JOIN lines ON sls_ord_num = order_number AND version IN (new_version, new_version - 1)
GROUP BY ALL HAVING line_change != 0
