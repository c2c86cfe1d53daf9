-- Inconsistent combinations of amount, quantity and price.
SELECT DISTINCT amount AS sls_sales, sls_quantity, price AS sls_price
FROM ${judged_sales} WHERE sls_ord_num IS NOT NULL AND bad_amounts
ORDER BY ALL NULLS FIRST
