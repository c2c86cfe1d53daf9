-- The customer numbers on which the systems disagree.
WITH crm AS ${silver_customers}, demographics AS ${silver_demographics}, locations AS ${silver_locations}
SELECT *
FROM (
    SELECT customer_number,
        (SELECT count(*) FROM crm WHERE cst_key = customer_number) AS crm_rows,
        (SELECT count(*) FROM demographics WHERE cid = customer_number) AS demographic_rows,
        (SELECT count(*) FROM locations WHERE cid = customer_number) AS location_rows,
        customer_number IN (
            SELECT cid FROM crm JOIN demographics ON cid = cst_key
            WHERE cst_gndr <> gen AND 'n/a' NOT IN (cst_gndr, gen)
        ) AS gender_conflict
    FROM (SELECT cst_key AS customer_number FROM crm UNION SELECT cid FROM demographics UNION SELECT cid FROM locations)
    WHERE customer_number IS NOT NULL
)
WHERE crm_rows <> 1 OR demographic_rows <> 1 OR location_rows <> 1 OR gender_conflict
