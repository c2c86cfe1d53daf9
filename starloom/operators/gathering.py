"""Repartitioning for aggregations on high-cardinality keys.

Spark runs a partial aggregation before shuffling. When nearly all keys are distinct this saves nothing, and each task
holds a hash table as large as its input. These helpers shuffle first, scaling the partition count to the row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, when

from starloom.operators.lookup import find_hot_keys

ROWS_PER_TASK_SETTING = "spark.starloom.rowsPerTask"
ROWS_PER_TASK = 1_000_000
# Holds the salt for rows with a hot key; null for all other keys.
SALT_COLUMN = "_part"


def repartition_by_keys(
    df: DataFrame, keys: Sequence[Column | str], expected_rows: int
) -> DataFrame:
    """Repartition by ``keys``, sized for ``expected_rows``. Grouping by a superset of them needs no further shuffle."""
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_SETTING, None) or ROWS_PER_TASK)
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, ceil(expected_rows / rows_per_task)),
        *keys,
    )


def repartition_with_salt(
    df: DataFrame, key: str, fanout: int = 1, probe: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``key`` and a new ``SALT_COLUMN`` that splits hot keys. The caller merges results across salts.

    Args:
        fanout: the number of rows that downstream processing produces per input row.
        probe: a cheaper single-column DataFrame with the same keys as ``df``. It does not affect the result.
    """
    keys_df = df.select(key) if probe is None else probe.toDF(key)
    hot_keys = [value for (value,) in find_hot_keys(keys_df, [key])]
    expected_rows = keys_df.count() * fanout
    if not hot_keys:
        # Add the constant salt last: Spark drops constants from groupings but not partitionings, forcing a reshuffle.
        return repartition_by_keys(df, [key], expected_rows).withColumn(
            SALT_COLUMN, lit(None).cast("int")
        )
    salt = when(col(key).isin(hot_keys), spark_partition_id())
    return repartition_by_keys(
        df.withColumn(SALT_COLUMN, salt), [key, SALT_COLUMN], expected_rows
    )
