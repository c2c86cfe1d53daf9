-- Every raw sales line with its cleansed values and whether those break the two sales rules.
SELECT *,
    (order_date > shipping_date OR order_date > due_date) IS TRUE AS bad_dates,
    (amount > 0 AND sls_quantity > 0 AND price > 0 AND amount = sls_quantity * price) IS NOT TRUE AS bad_amounts
FROM ${repaired_sales}
