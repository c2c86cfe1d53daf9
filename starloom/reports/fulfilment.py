"""Fulfilment reports: shipping times and open order backlog."""

from __future__ import annotations

from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    lit,
    stack,
    when,
)

from starloom.functions.amounts import total
from starloom.functions.dates import month_start
from starloom.operators.frames import build_calendar, filter_computed


def shipping_times(wide_sales: DataFrame) -> DataFrame:
    """Compute days-to-ship statistics and late line counts per country and order month.

    Only lines shipped and due on or after their order date are included. Shipping times are whole days,
    so their histogram is small and gives exact percentiles.
    """
    order_dt = col("order_date")
    ship_dt = col("shipping_date")
    due_dt = col("due_date")
    histogram = (
        filter_computed(wide_sales, (order_dt <= ship_dt) & (order_dt <= due_dt))
        .groupBy(
            "country",
            month_start(order_dt).alias("order_month"),
            datediff(ship_dt, order_dt).alias("wait"),
        )
        .agg(count("*").alias("lines"), count_if(ship_dt > due_dt).alias("late"))
    )
    window = Window.partitionBy("country", "order_month")
    window_counts = {
        "through": F.sum("lines").over(window.orderBy("wait")),
        "of": F.sum("lines").over(window),
    }

    def compute_percentile(percentile: int) -> Column:
        return F.min(when(col("through") * 100 >= col("of") * percentile, col("wait")))

    return (
        histogram.withColumns(window_counts)
        .groupBy("country", "order_month")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("late").alias("late_lines"),
            (F.sum(col("lines") * col("wait")) / F.sum("lines")).alias("mean_days"),
            compute_percentile(50).alias("median_days"),
            compute_percentile(95).alias("p95_days"),
        )
    )


def daily_backlog(sales: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Compute the open (ordered but unshipped) and overdue silver sales lines for each day in a date range.

    To avoid exploding each line into one row per open day, the backlog is a running total of deltas. A line
    contributes at most three: when it is ordered, when it becomes overdue and when it ships.
    """
    order_dt = col("sls_order_dt")
    ship_dt = col("sls_ship_dt")
    due_dt = col("sls_due_dt")
    line_count = col("lines")
    amount = col("amount")
    zero = lit(0).cast("long")
    sums = sales.groupBy(order_dt, ship_dt, due_dt).agg(
        count("*").alias("lines"), total("sls_sales").alias("amount")
    )

    def is_open_on(day: Column) -> Column:
        return day.isNotNull() & (ship_dt.isNull() | (day < ship_dt))

    overdue_from = when(due_dt.isNotNull(), greatest(order_dt, date_add(due_dt, 1)))
    overdue_count = when(is_open_on(overdue_from), line_count).otherwise(zero)
    measures = ["open_lines", "open_amount", "overdue_lines"]
    events = [
        (order_dt, line_count, amount, zero),
        (overdue_from, zero, zero, overdue_count),
        (ship_dt, -line_count, -amount, -overdue_count),
    ]
    daily_deltas = (
        filter_computed(sums, is_open_on(order_dt))
        .select(stack(lit(len(events)), *chain(*events)).alias("day", *measures))
        .filter(col("day") <= last_day)
        .unionByName(
            build_calendar(sales.sparkSession, first_day, last_day, "day"),
            allowMissingColumns=True,
        )
        .groupBy(greatest("day", lit(first_day)).alias("calendar_day"))
        .agg(*(total(name).alias(name) for name in measures))
    )
    # An unpartitioned window is safe here because there is only one row per day in the range.
    return daily_deltas.withColumns(
        {name: F.sum(name).over(Window.orderBy("calendar_day")) for name in measures}
    )
