-- The customers who differ once the deliveries are part of the dimension.
SELECT customer_id,
    CASE
        WHEN earlier.customer_key IS NULL THEN 'inserted'
        WHEN earlier.attributes IS DISTINCT FROM later.attributes THEN 'updated' ELSE 'rekeyed'
    END AS change_type,
    earlier.customer_key AS old_key, later.customer_key AS new_key,
    coalesce(array_to_string([
        name FOR name, place IN
            ['customer_number', 'first_name', 'last_name', 'country', 'marital_status', 'gender', 'birthdate',
                'create_date']
        IF earlier.customer_key IS NOT NULL AND earlier.attributes[place] IS DISTINCT FROM later.attributes[place]
    ], ','), '') AS changed_columns
FROM (WITH crm_cust_info AS ${all_customer_records} SELECT * FROM ${first_customer_rows}) AS later
LEFT JOIN ${first_customer_rows} AS earlier USING (customer_id)
WHERE earlier.customer_key IS DISTINCT FROM later.customer_key OR earlier.attributes IS DISTINCT FROM later.attributes
