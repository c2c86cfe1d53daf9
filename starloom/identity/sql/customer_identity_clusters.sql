-- Each id with the least id and the number of ids that it can reach.
WITH RECURSIVE numbers AS (
        SELECT DISTINCT cst_id, nullif(upper(trim(cst_key, ' ')), '') AS number FROM crm_cust_info
        WHERE cst_id IS NOT NULL
    ),
    people AS ${personal_details},
    links AS (
        SELECT a.cst_id AS here, b.cst_id AS there FROM numbers AS a JOIN numbers AS b USING (number)
        UNION SELECT a.cst_id, b.cst_id FROM people AS a JOIN people AS b USING (first_name, last_name, bdate)
    ),
    reach AS (
        SELECT cst_id AS customer_id, cst_id AS here FROM numbers
        UNION SELECT customer_id, there FROM reach JOIN links USING (here)
    )
SELECT customer_id, min(here) AS master_id, count(*) AS cluster_size FROM reach GROUP BY ALL
