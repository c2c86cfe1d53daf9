-- Missing or negative costs.
SELECT prd_cost FROM ${silver_products} WHERE (prd_cost >= 0) IS NOT TRUE
