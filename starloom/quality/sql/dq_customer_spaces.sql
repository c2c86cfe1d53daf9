-- Padded customer numbers.
SELECT cst_key FROM ${silver_customers} WHERE regexp_matches(cst_key, '^ | $')
