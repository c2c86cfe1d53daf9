-- Totals by year, country and category, with every subtotal.
SELECT grouping(order_year, country, category)::INTEGER AS rolled_up, order_year, country, category,
    count(*) AS line_count, count(DISTINCT order_number) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM (SELECT *, year(order_date)::INTEGER AS order_year FROM ${gold_layer_build})
GROUP BY CUBE (order_year, country, category) HAVING count(*) > 0
