"""Sales reports aggregated by order, month and segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    arrays_zip,
    col,
    count,
    count_distinct,
    explode,
    inline,
    isnull,
    lit,
    month,
    when,
    year,
)

from starloom.functions.amounts import safe_ratio, total
from starloom.functions.conditions import any_of, is_distinct_from
from starloom.functions.dates import completed_years, month_start
from starloom.operators.gathering import SALT_COLUMN, repartition_with_salt
from starloom.quality.suites import EARLIEST_BIRTHDATE

# The bit set in the ``rolled_up`` grouping ID when each column is rolled up.
CUBE_COLUMNS = {"order_year": 4, "country": 2, "category": 1}
ORDER_PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of an approximate quantile is at most about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def aggregate_orders(sales: DataFrame) -> DataFrame:
    """Aggregate silver sales to one row per order, flagging orders with conflicting customers or order dates."""
    is_inconsistent = any_of(
        is_distinct_from(F.min(name), F.max(name))
        for name in ("sls_cust_id", "sls_order_dt")
    )
    return sales.groupBy(col("sls_ord_num").alias("order_number")).agg(
        F.min("sls_cust_id").alias("customer_id"),
        F.min("sls_order_dt").alias("order_date"),
        F.max("sls_ship_dt").alias("last_shipping_date"),
        count("*").alias("line_count"),
        count_distinct("sls_prd_key").alias("product_count"),
        total("sls_quantity").alias("quantity"),
        total("sls_sales").alias("sales_amount"),
        is_inconsistent.alias("inconsistent"),
    )


def order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = ORDER_PERCENTILES
) -> DataFrame:
    """Estimate order value percentiles per year, using mergeable sketches to avoid a sort."""
    estimates = approx_percentile(
        "sales_amount",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    yearly = orders.groupBy(year("order_date").alias("order_year")).agg(
        lit(list(percentiles)).alias("percentile"),
        count("*").alias("order_count"),
        estimates.alias("order_amount"),
    )
    exploded = yearly.select(
        "order_year", "order_count", inline(arrays_zip("percentile", "order_amount"))
    )
    return exploded.select(yearly.columns)


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Aggregate silver sales by month, with a running total and a year-over-year comparison."""
    monthly = (
        sales.groupBy(month_start(col("sls_order_dt")).alias("order_month"))
        .agg(
            count_distinct("sls_ord_num").alias("order_count"),
            count_distinct("sls_cust_id").alias("customer_count"),
            total("sls_quantity").alias("quantity"),
            total("sls_sales").alias("sales_amount"),
        )
        .dropna(subset="order_month")
    )
    # An unpartitioned window is safe here because there is only one row per month.
    month_window = Window.orderBy(year("order_month") * 12 + month("order_month"))
    return monthly.withColumns(
        {
            "running_amount": F.sum("sales_amount").over(month_window),
            "prior_year_amount": F.sum("sales_amount").over(
                month_window.rangeBetween(-12, -12)
            ),
        }
    ).withColumn(
        "growth", safe_ratio(col("sales_amount"), col("prior_year_amount")) - 1
    )


def cube(wide_sales: DataFrame, order_numbers: DataFrame | None = None) -> DataFrame:
    """Aggregate denormalised sales by year, country and category, with all subtotals and exact order counts.

    ``DataFrame.cube`` with a distinct count would shuffle every order once per grouping set. Instead, lines are
    repartitioned by order once, into partitions small enough to compute all eight grouping sets locally.
    Skewed orders are salted and partially aggregated, and only their subtotals are merged.

    Args:
        order_numbers: the order number column before any joins, which is cheaper to scan when sizing partitions.
    """

    def aggregate(df: DataFrame, order_count: Column, *keys: str) -> DataFrame:
        sums = [
            total(name).alias(name)
            for name in ("line_count", "quantity", "sales_amount")
        ]
        return df.groupBy(*keys, *CUBE_COLUMNS).agg(
            sums[0], order_count.alias("order_count"), *sums[1:]
        )

    grouping_ids = list(range(2 ** len(CUBE_COLUMNS)))
    one = lit(1)
    lines = wide_sales.withColumn("order_year", year("order_date"))
    lines = lines.select("order_number", *CUBE_COLUMNS, "quantity", "sales_amount")
    salted = repartition_with_salt(
        lines, "order_number", len(grouping_ids), order_numbers
    ).withColumn("line_count", one)
    expanded = salted.withColumn("rolled_up", explode(lit(grouping_ids))).withColumns(
        {
            name: when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
            for name, bit in CUBE_COLUMNS.items()
        }
    )
    per_order = aggregate(expanded, one, "order_number", SALT_COLUMN, "rolled_up")
    tagged = per_order.withColumn(
        "split_order", when(col(SALT_COLUMN).isNotNull(), col("order_number"))
    )
    distinct_count = when(isnull("split_order"), count("*")).otherwise(one)
    return aggregate(
        aggregate(tagged, distinct_count, "split_order", "rolled_up"),
        total("order_count"),
        "rolled_up",
    )


def aggregate_by_market(wide_sales: DataFrame) -> DataFrame:
    """Compute line count, distinct buyers and revenue per country and category from denormalised sales."""
    return wide_sales.groupBy("country", "category").agg(
        count("*").alias("line_count"),
        count_distinct("customer_id").alias("customer_count"),
        total("sales_amount").alias("sales_amount"),
    )


def aggregate_by_demographics(wide_sales: DataFrame) -> DataFrame:
    """Aggregate known customers' sales by product line, gender, marital status and age decade on the order date."""
    birthdate = col("birthdate")
    order_date = col("order_date")
    age = when(
        birthdate.between(EARLIEST_BIRTHDATE, order_date),
        completed_years(birthdate, order_date),
    )
    return (
        wide_sales.dropna(subset="customer_id")
        .groupBy(
            ((age / 10).cast("int") * 10).alias("age_decade"),
            "gender",
            "marital_status",
            "product_line",
        )
        .agg(
            count_distinct("customer_id").alias("customer_count"),
            count("*").alias("line_count"),
            total("sales_amount").alias("sales_amount"),
        )
    )
