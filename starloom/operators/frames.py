"""Small helpers for building DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    least,
    lit,
    sequence,
    when,
)

RUN_LENGTH = 4096


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def filter_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without triggering predicate pushdown.

    Spark pushes an ordinary filter below the projection, recomputing a column for every reference to it
    in the condition. A generator that yields zero or one row stays above the projection.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def build_calendar(
    spark: SparkSession, start_date: date, end_date: date, output_column: str
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias(output_column)
    )


def explode_sequence(df: DataFrame, end_column: str, output_column: str) -> DataFrame:
    """Repeat each row with ``output_column`` running from 1 to its ``end_column`` value, which must be positive.

    Long sequences are split into chunks and distributed across tasks.
    """
    chunk_start = col("_first")
    chunks = df.withColumn(
        "_first", explode(sequence(lit(1), end_column, lit(RUN_LENGTH)))
    )
    numbers = sequence(chunk_start, least(chunk_start + RUN_LENGTH - 1, end_column))
    return chunks.repartition(*chunks.columns).select(
        *df.columns, explode(numbers).alias(output_column)
    )
