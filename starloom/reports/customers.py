"""Customer reports: lifetime sales, cohort retention, RFM scores and distinct buyer counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    months_between,
    trunc,
    when,
)

from starloom.functions.amounts import safe_ratio, total
from starloom.functions.dates import month_start
from starloom.operators.numbering import running_total
from starloom.operators.profiling import key_counts
from starloom.sources.scratch import materialise

SCORE_LEVELS = 5
# Sketches of 2 ** 14 buckets take about 16 kB each and have a standard error below 1 percent.
SKETCH_BITS = 14


def filter_purchases(sales: DataFrame) -> DataFrame:
    """Return silver sales lines with a customer ID and an order date, even if the customer is not in the CRM."""
    purchases = sales.filter(
        col("sls_cust_id").isNotNull() & col("sls_order_dt").isNotNull()
    )
    return purchases.withColumnsRenamed(
        {"sls_cust_id": "customer_id", "sls_order_dt": "order_date"}
    )


def lifetime_sales(fact: DataFrame, customers: DataFrame, today: date) -> DataFrame:
    """Compute orders, spending and recency for every customer dimension row, including those without sales."""
    metrics = {
        "order_count": count_distinct("order_number"),
        "product_count": count_distinct("product_key"),
        "quantity": F.sum("quantity"),
        "sales_amount": F.sum("sales_amount"),
    }
    customer_totals = fact.groupBy("customer_key").agg(
        *(metric.alias(name) for name, metric in metrics.items()),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return (
        customers.select("customer_key", "customer_id", "country")
        .join(customer_totals, "customer_key", "left")
        .fillna(0, list(metrics))
        .withColumn("recency_days", datediff(lit(today), "last_order_date"))
        .withColumn(
            "average_order_amount", safe_ratio(col("sales_amount"), col("order_count"))
        )
    )


def monthly_cohorts(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first purchase month."""
    customer_months = filter_purchases(sales).groupBy(
        "customer_id", month_start(col("order_date")).alias("month")
    )
    # Both windows have one row per month in each partition, regardless of a customer's line count.
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        customer_months.agg(F.sum("sls_sales").alias("amount"))
        .withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"), total("amount").alias("sales_amount")
        )
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "retention",
            "sales_amount",
        )
    )


def rfm_measures(sales: DataFrame, today: date) -> DataFrame:
    """Compute each buyer's recency in days, order count and total spending as of ``today``."""
    return (
        filter_purchases(sales)
        .filter(col("order_date") <= today)
        .groupBy("customer_id")
        .agg(
            datediff(lit(today), F.max("order_date")).alias("recency_days"),
            count_distinct("sls_ord_num").alias("order_count"),
            total("sls_sales").alias("sales_amount"),
        )
    )


def rfm_scores(measures: DataFrame) -> DataFrame:
    """Score each RFM measure from 1 to 5 by the exact fraction of buyers with a strictly worse value.

    To avoid ranking every buyer, a cumulative count over the distinct values finds the four quintile
    thresholds, and each buyer is compared against them.
    """
    ranking_exprs = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "monetary_score": col("sales_amount"),
    }
    measures = materialise(measures)
    buyer_count = max(measures.count(), 1)
    unpivoted = measures.withColumns(ranking_exprs).unpivot(
        [], list(ranking_exprs), "score", "merit"
    )
    cumulative = running_total(
        key_counts(unpivoted, ["score", "merit"]),
        ["score", "merit"],
        "row_count",
        "through",
    )

    def get_quintile(cumulative_count: Column) -> Column:
        return call_function("div", cumulative_count * SCORE_LEVELS, lit(buyer_count))

    # The running total does not reset between measures, but the offset is a multiple of buyer_count and cancels out.
    score_step = get_quintile(col("through")) - get_quintile(
        col("through") - col("row_count")
    )
    scores = dict.fromkeys(ranking_exprs, lit(1))
    for name, threshold, increment in (
        cumulative.filter(score_step > 0).select("score", "merit", score_step).collect()
    ):
        scores[name] += when(ranking_exprs[name] > threshold, increment).otherwise(0)
    return measures.withColumns(scores)


def daily_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Compute the line count and a HyperLogLog sketch of customer IDs for each day."""
    sketch = hll_sketch_agg("customer_id", SKETCH_BITS)
    return (
        filter_purchases(sales)
        .groupBy("order_date")
        .agg(count("*").alias("line_count"), sketch.alias("sketch"))
    )


def estimate_buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per day, month and year by merging the daily sketches."""
    day = col("order_date")
    grains = {"day": day, "month": month_start(day), "year": trunc(day, "year")}
    periods = sketches.withColumns(grains).unpivot(
        ["line_count", "sketch"], list(grains), "grain", "period_start"
    )
    merged = hll_union_agg("sketch")
    # Self-union for determinism: a sketch's estimate depends on insertion order until it is unioned with a full one.
    buyers = hll_sketch_estimate(hll_union(merged, merged))
    return periods.groupBy("grain", "period_start").agg(
        F.sum("line_count").alias("line_count"), buyers.alias("buyers")
    )
