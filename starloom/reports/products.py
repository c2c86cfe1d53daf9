"""Product reports: margins, best sellers and market basket analysis."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    size,
    struct,
    to_json,
    when,
    xxhash64,
    year,
)

from starloom.functions.amounts import safe_ratio, total
from starloom.operators.baskets import Baskets
from starloom.operators.gathering import repartition_by_keys
from starloom.operators.latest import top_per_key
from starloom.operators.lookup import lookup
from starloom.operators.validity import join_as_of
from starloom.sources.scratch import materialise

BEST_SELLER_COUNT = 10
MIN_SHARED_ORDERS = 5
# A frequent itemset must appear in at least 1 / INVERSE_MIN_SUPPORT of all orders.
INVERSE_MIN_SUPPORT = 2000
# Number of disjoint hash buckets for counting a product's orders and buyers. Spreads skewed products across tasks.
PRODUCT_SLICES = 32


def product_margins(
    fact: DataFrame, products: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Compute buyers, revenue, margin at current cost and category share for every product dimension row.

    Args:
        row_count: approximate row count of the fact table, if known without computing it. Only used to size partitions.
    """
    amount = col("sales_amount")
    totals = product_totals(fact, fact.count() if row_count is None else row_count)
    margin = col("costed_amount") - col("costed_quantity").cast("decimal(20)") * col(
        "cost"
    )
    report = materialise(
        products.select(
            "product_key", "product_number", "category", "product_line", "cost"
        )
        .join(totals, "product_key", "left")
        .fillna(0, totals.drop("product_key").columns)
        .withColumn("margin", margin.try_cast("long"))
        .drop("cost", "costed_quantity", "costed_amount")
    )
    # Encode the category as JSON to get a null-safe join key.
    keyed_report = report.withColumn("group", to_json(struct("category")))
    category_totals = keyed_report.groupBy("group").agg(
        F.sum(amount).alias("category_amount")
    )
    return lookup(
        keyed_report, materialise(category_totals), "group", few_matches=True
    ).select(
        *report.columns,
        safe_ratio(amount, col("category_amount")).alias("category_share"),
    )


def product_totals(fact: DataFrame, row_count: int) -> DataFrame:
    """Compute exact order and buyer counts and sales totals per product from a fact table of about ``row_count`` rows.

    Each line is exploded into two narrow rows, one for its order and one for its buyer. Rows with the same key
    are shuffled to the same partition, so each task holds only its share of the distinct keys.
    """
    amount = col("sales_amount")
    quantity = col("quantity")
    measures = {
        "quantity": quantity,
        "sales_amount": amount,
        "costed_quantity": when(amount.isNotNull(), quantity),
        "costed_amount": when(quantity.isNotNull(), amount),
    }
    exploded = fact.withColumn("of_order", explode(lit([True, False])))
    salted = exploded.select(
        "product_key",
        when(~col("of_order"), col("customer_key")).alias("customer_key"),
        *(
            when(col("of_order"), col(name)).alias(name)
            for name in ("order_number", "quantity", "sales_amount")
        ),
    ).withColumn(
        "slice", pmod(xxhash64("order_number", "customer_key"), lit(PRODUCT_SLICES))
    )
    return (
        repartition_by_keys(salted, ["product_key", "slice"], 2 * row_count)
        .groupBy("product_key", "slice", "order_number", "customer_key")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .groupBy("product_key")
        .agg(
            count("order_number").alias("order_count"),
            count("customer_key").alias("customer_count"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )


def historical_margins(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Join each silver sales line to its product's cost as of the order date and compute the margin."""
    lines = sales.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales"
    )
    join_key = col("prd_key").alias("sls_prd_key")
    versions = products.select(
        join_key, "prd_id", "prd_start_dt", "prd_end_dt", "prd_cost"
    )
    lines_with_cost = join_as_of(
        lines, versions, "sls_prd_key", "sls_order_dt", "prd_start_dt", "prd_end_dt"
    )
    margin = col("sls_sales") - col("sls_quantity").cast("long") * col("prd_cost")
    return lines_with_cost.drop("prd_end_dt").withColumn("margin", margin)


def best_sellers(wide_sales: DataFrame, top_n: int = BEST_SELLER_COUNT) -> DataFrame:
    """Return the ``top_n`` products by revenue per country and year from denormalised sales."""
    revenue = (
        wide_sales.dropna(subset=["product_number", "order_date"])
        .groupBy("country", year("order_date").alias("order_year"), "product_number")
        .agg(total("sales_amount").alias("sales_amount"))
    )
    order_by = [desc("sales_amount"), asc("product_number")]
    ranked = top_per_key(
        revenue, ["country", "order_year"], order_by, top_n, "sales_rank"
    )
    return ranked.select(
        "country", "order_year", "sales_rank", "product_number", "sales_amount"
    )


def order_baskets(sales: DataFrame) -> Baskets:
    """Build a basket of distinct products for each order in silver sales."""
    return Baskets(sales.select("sls_ord_num", "sls_prd_key"))


def find_frequent_pairs(
    baskets: Baskets, min_orders: int = MIN_SHARED_ORDERS
) -> DataFrame:
    """Find product pairs frequently ordered together and their ``lift`` (observed over expected co-occurrence)."""
    pairs = enriched = materialise(
        baskets.frequent_pairs(min_orders).toDF("product_a", "product_b", "order_count")
    )
    for side in "ab":
        item_counts = baskets.items.toDF(f"product_{side}", f"orders_{side}")
        enriched = lookup(
            enriched, item_counts, f"product_{side}", few_matches=True, probe=pairs
        )
    lift = (
        col("order_count")
        * float(baskets.count())
        / (col("orders_a").cast("double") * col("orders_b"))
    )
    return enriched.select(*pairs.columns, "orders_a", "orders_b", lift.alias("lift"))


def find_frequent_itemsets(
    baskets: Baskets,
    min_orders: int = MIN_SHARED_ORDERS,
    inverse_min_support: int = INVERSE_MIN_SUPPORT,
) -> DataFrame:
    """Find frequent itemsets of two or more products.

    An itemset must appear in at least ``min_orders`` orders and have support of at least ``1 / inverse_min_support``.
    """
    total_orders = baskets.count()
    return baskets.frequent_sets(
        max(min_orders, ceil(total_orders / inverse_min_support))
    ).select(
        col("items").alias("products"),
        size("items").alias("set_size"),
        col("baskets").alias("order_count"),
        safe_ratio(col("baskets"), lit(total_orders)).alias("support"),
    )
