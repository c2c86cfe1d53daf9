-- The product pairs that share at least five orders.
WITH members AS (SELECT *, count(*) OVER (PARTITION BY product) AS baskets FROM ${order_baskets})
SELECT a.product AS product_a, b.product AS product_b, count(*) AS order_count, a.baskets AS orders_a,
    b.baskets AS orders_b, count(*) * (SELECT count(DISTINCT basket) FROM members) / (a.baskets * b.baskets) AS lift
FROM members AS a JOIN members AS b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.baskets, b.baskets HAVING count(*) >= 5
