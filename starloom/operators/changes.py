"""Change detection between snapshots with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from starloom.functions.conditions import is_distinct_from, concat_true_condition_names

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"


def compare_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: str, compare_columns: Sequence[str]
) -> DataFrame:
    """Return one row per key with ``old`` and ``new`` row structs, ``changed_columns`` and ``change_type``."""
    before, after = col("old"), col("new")
    in_both = before.isNotNull() & after.isNotNull()
    changed_columns = concat_true_condition_names(
        {
            name: in_both & is_distinct_from(before[name], after[name])
            for name in compare_columns
        }
    )
    change_type = (
        when(before.isNull(), INSERTED)
        .when(after.isNull(), DELETED)
        .when(col("changed_columns") != "", UPDATED)
        .otherwise(UNCHANGED)
    )
    return (
        old_df.select(key, struct("*").alias("old"))
        .join(new_df.select(key, struct("*").alias("new")), key, "full")
        .withColumn("changed_columns", changed_columns)
        .withColumn("change_type", change_type)
    )
