-- Every delivered sales line as a fact row.
WITH crm_sales_details AS (SELECT * FROM crm_sales_delta)
SELECT * FROM ${gold_fact_sales}
