"""Global row numbers and running totals, computed without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from starloom.functions.literals import array_literal
from starloom.sources.scratch import materialise


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str, first: int = 1
) -> DataFrame:
    """Prepend a gapless row number, ascending by ``order_by`` with nulls first.

    Rows are range-partitioned, numbered within each partition and offset by the row count of the preceding
    partitions. Numbering is deterministic as long as only exact duplicates tie on ``order_by``.
    """
    partitioned = materialise(
        _range_partition_and_sort(df, order_by).withColumn(
            "_position", monotonically_increasing_id()
        )
    )
    partition_stats = (
        partitioned.groupBy("_range").agg(count("*"), F.min("_position")).collect()
    )
    offsets, next_number = {}, first
    for partition_id, size, min_position in sorted(partition_stats):
        offsets[partition_id] = next_number - min_position
        next_number += size
    return partitioned.select(
        (col("_position") + _lookup_range_value(offsets)).alias(output_column),
        *df.columns,
    )


def running_total(
    df: DataFrame, order_by: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Append the inclusive cumulative sum of the non-null integer ``value_column``, ordered by ``order_by``."""
    partitioned = materialise(_range_partition_and_sort(df, order_by))
    offsets, cumulative_sum = {}, 0
    for partition_id, subtotal in sorted(
        partitioned.groupBy("_range").agg(F.sum(value_column)).collect()
    ):
        offsets[partition_id] = cumulative_sum
        cumulative_sum += subtotal
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.select(
        *df.columns,
        (F.sum(value_column).over(window) + _lookup_range_value(offsets)).alias(
            output_column
        ),
    )


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows, with at most one range per shuffle partition.

    Spark resamples the range boundaries for each action, so the result must be materialised before it is read
    twice. Ties are broken by input partition ID, which splits runs of equal rows and is stable across retries.
    """
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(*df.columns, spark_partition_id().alias("_range"))
    )


def _lookup_range_value(values_by_range: Mapping[int, int]) -> Column:
    values = [
        values_by_range.get(index, 0)
        for index in range(max(values_by_range, default=0) + 1)
    ]
    return array_literal(values, "bigint")[col("_range")]
