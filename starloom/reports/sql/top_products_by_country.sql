-- The ten products with the most revenue per country and year.
SELECT country, order_year,
    (row_number() OVER (PARTITION BY country, order_year ORDER BY sales_amount DESC, product_number))::INTEGER
        AS sales_rank,
    product_number, sales_amount
FROM (
    SELECT country, year(order_date)::INTEGER AS order_year, product_number,
        coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM ${gold_layer_build} WHERE product_number IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
)
QUALIFY sales_rank <= 10
