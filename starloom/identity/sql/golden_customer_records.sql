-- Per cluster, the newest known value of each attribute.
SELECT master_id, cluster_size AS account_count,
    any_value(COLUMNS(* EXCLUDE (master_id, cluster_size, create_date, customer_key))
        ORDER BY create_date DESC, customer_key DESC)
FROM (
    SELECT master_id, cluster_size, create_date, customer_key,
        nullif(nullif(COLUMNS('^(customer_number|.*_name|country|marital_status|gender)$'), ''), 'n/a') AS '\1',
        if(birthdate >= DATE '1924-01-01', birthdate, NULL) AS birthdate
    FROM ${gold_dim_customers} JOIN ${customer_identity_clusters} USING (customer_id)
)
GROUP BY master_id, cluster_size
