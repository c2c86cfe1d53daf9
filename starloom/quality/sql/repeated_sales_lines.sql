-- Silver sales lines that occur more than once.
SELECT *, sls_sales * (copies - 1) AS surplus_amount
FROM (SELECT * EXCLUDE dwh_create_date, count(*) AS copies FROM ${silver_sales} GROUP BY ALL)
WHERE copies > 1
