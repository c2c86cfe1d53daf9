-- Each fully named customer with each of their plausible birthdates.
SELECT DISTINCT cst_id, lower(cst_firstname) AS first_name, lower(cst_lastname) AS last_name, bdate
FROM ${silver_customers} JOIN ${silver_demographics} ON cid = cst_key
WHERE cst_firstname <> '' AND cst_lastname <> '' AND bdate >= DATE '1924-01-01'
