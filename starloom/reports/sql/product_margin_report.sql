-- Buyers, revenue, margin and category share of every row of the product dimension.
SELECT *, sales_amount / nullif(greatest(sum(sales_amount) OVER (PARTITION BY category), 0), 0) AS category_share
FROM (
    SELECT product_key, product_number, category, product_line, count(DISTINCT order_number) AS order_count,
        count(DISTINCT customer_key) AS customer_count, coalesce(sum(quantity), 0)::BIGINT AS quantity,
        coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
        TRY_CAST(coalesce(sum(sales_amount - quantity::BIGINT * cost), 0) AS BIGINT) AS margin
    FROM ${gold_dim_products} LEFT JOIN ${gold_fact_sales} USING (product_key)
    GROUP BY product_key, product_number, category, product_line
)
