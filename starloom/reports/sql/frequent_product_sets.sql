-- The product sets that are in five orders and in one of 2,000, grown by one product at a time.
WITH RECURSIVE members AS (SELECT *, count(DISTINCT basket) OVER () AS baskets FROM ${order_baskets}),
    frequent AS (SELECT * FROM members QUALIFY count(*) OVER (PARTITION BY product) >= greatest(5, baskets / 2000)),
    held AS (
        SELECT basket, baskets, [product] AS products FROM frequent
        UNION ALL
        SELECT basket, held.baskets, list_append(products, product)
        FROM held JOIN frequent USING (basket) WHERE product > products[-1]
        QUALIFY count(*) OVER (PARTITION BY products, product) >= greatest(5, held.baskets / 2000)
    )
SELECT products, len(products)::INTEGER AS set_size, count(*) AS order_count, count(*) / any_value(baskets) AS support
FROM held WHERE len(products) > 1 GROUP BY products
