-- The sales fact.
SELECT * EXCLUDE dwh_create_date FROM ${keyed_sales}
