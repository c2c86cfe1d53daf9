"""Data profiling helpers. Profiling more columns does not increase the number of scans per column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    inline,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
)

from starloom.functions.amounts import total
from starloom.functions.text import is_padded
from starloom.operators.frames import union_all


def row_count(
    df: DataFrame, count_column: str = "row_count", **labels: str
) -> DataFrame:
    """Return a single row with the ``labels`` as literal columns, followed by the row count."""
    return df.agg(
        *(lit(text).alias(label) for label, text in labels.items()),
        count("*").alias(count_column),
    )


def key_counts(
    df: DataFrame, keys: Sequence[str], count_column: str = "row_count"
) -> DataFrame:
    """Count the rows per key, including null keys."""
    return df.groupBy(*keys).agg(count("*").alias(count_column))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct value combinations of ``columns``, sorted ascending with nulls first."""
    return df.select(*columns).distinct().orderBy(*columns)


def preview_rows(df: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows ordered by all columns, as ``row_no`` and untruncated JSON ``content``.

    Each partition emits only its own first ``n`` rows, which avoids a full sort.
    """
    top_rows = df.orderBy(*df.columns).limit(n)
    indexed = top_rows.agg(
        sort_array(collect_list(struct(*df.columns))).alias("rows")
    ).select(posexplode("rows"))
    return indexed.select(
        (col("pos") + 1).alias("row_no"),
        to_json("col", {"timeZone": "UTC"}).alias("content"),
    )


def value_counts(df: DataFrame, columns: Sequence[str], value_column: str) -> DataFrame:
    """Count the rows per ``column_name`` and value, with values cast to strings in ``value_column``."""
    return key_counts(
        _unpivot_columns(df, columns, value_column), ["column_name", value_column]
    )


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and null count for every column of every table."""

    def count_table_nulls(table_name: str, df: DataFrame) -> DataFrame:
        non_null_counts = df.agg(
            count("*").alias("row_count"),
            *(count(name).alias(name) for name in df.columns),
        )
        return non_null_counts.unpivot(
            "row_count", df.columns, "column_name", "filled"
        ).select(
            lit(table_name).alias("table_name"),
            "column_name",
            "row_count",
            (col("row_count") - col("filled")).alias("null_count"),
        )

    return union_all(
        count_table_nulls(table_name, df) for table_name, df in tables.items()
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column of every table: null, exact distinct and padded counts, min, max and maximum length.

    Statistics are derived from value counts, so only distinct values are shuffled. Each column is scanned
    and aggregated separately, so a task holds the raw values of only one column.
    """

    def profile_column(table_name: str, column_name: str, df: DataFrame) -> DataFrame:
        value, weight = col("value"), col("weight")
        text = value.cast("string")
        return key_counts(
            df.select(col(column_name).alias("value")), ["value"], "weight"
        ).agg(
            lit(table_name).alias("table_name"),
            lit(column_name).alias("column_name"),
            total(weight).alias("row_count"),
            total(when(value.isNull(), weight)).alias("null_count"),
            count(value).alias("distinct_count"),
            total(when(is_padded(text), weight)).alias("padded_count"),
            F.min(value).cast("string").alias("min_value"),
            F.max(value).cast("string").alias("max_value"),
            F.max(length(text)).alias("max_length"),
        )

    return union_all(
        profile_column(table_name, name, df)
        for table_name, df in tables.items()
        for name in df.columns
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_percent: int
) -> DataFrame:
    """Return the non-null values that occur in at least ``min_percent`` percent of the rows, with exact counts.

    The first pass builds a sketch of ``100 / min_percent`` candidates per column, with no false negatives.
    The second pass counts only those candidates, so the long tail of rare values is never shuffled.
    """
    frequent_items = (
        df.select(*columns).freqItems(list(columns), min_percent / 100).toDF(*columns)
    )
    candidates = (
        frequent_items.select(*(col(name).cast("array<string>") for name in columns))
        .unpivot([], list(columns), "column_name", "values")
        .select("column_name", explode("values").alias("value"))
        .withColumn("key_value", col("value"))
    )
    unpivoted = _unpivot_columns(df, columns, "value").join(
        broadcast(candidates), ["column_name", "value"], "left"
    )
    return (
        key_counts(unpivoted, ["column_name", "key_value"])
        .groupBy("column_name")
        .agg(
            collect_list(struct("key_value", "row_count")).alias("counts"),
            total("row_count").alias("total_rows"),
        )
        .select("column_name", inline("counts"), "total_rows")
        .filter(
            col("key_value").isNotNull()
            & (col("row_count") * 100 >= col("total_rows") * min_percent)
        )
    )


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_column: str
) -> DataFrame:
    string_df = df.select(*(col(name).cast("string") for name in columns))
    return string_df.unpivot([], list(columns), "column_name", value_column)
