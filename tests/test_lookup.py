"""Tests that lookups match a plain left join and salt hot keys when the table cannot be broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from starloom.operators.lookup import (
    flag_orphan_keys,
    find_hot_keys,
    find_hot_keys_by_column,
    is_broadcastable,
    lookup,
    lookup_each,
    stable_row_id,
)
from starloom.sources.scratch import materialise
from tests.support import (
    to_multiset,
    configured,
    create_dataframe,
    count_spark_jobs,
    get_query_plan,
)

ROW_COUNT = 24_000


def create_skewed_df(spark, value_col, hot_key, hot_fraction=1 / 3):
    """Create a DataFrame where ``hot_fraction`` of each partition has ``hot_key`` and the remaining keys are unique."""
    key = when(col("id") % 30 < 30 * hot_fraction, lit(hot_key).cast("long")).otherwise(
        col("id")
    )
    return spark.range(ROW_COUNT, numPartitions=32).select(
        key.alias("key"), col("id").alias(value_col)
    )


def get_max_partition_share(df):
    partition_sizes = [
        size
        for _, size in df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("left_key", "left_share", "right_share"),
    [
        (29, 2 / 3, 0),
        (None, 2 / 3, 0),
        (-1, 2 / 3, 0),
        (29, 0, 2 / 3),
        (29, 1 / 3, 1 / 3),
    ],
    ids=[
        "hot row key",
        "null row key",
        "unmatched row key",
        "hot table key",
        "hot keys on both sides",
    ],
)
def test_salting_reduces_skew_without_changing_result(
    spark, as_if_large, left_key, left_share, right_share
):
    df = create_skewed_df(spark, "line", left_key, left_share)
    lookup_df = create_skewed_df(spark, "entry", 59, right_share)
    unsalted_df = df.join(lookup_df, "key", "left")
    salted_df = lookup(df, lookup_df, "key")

    assert to_multiset(salted_df) == to_multiset(unsalted_df)
    assert get_max_partition_share(salted_df) < 0.7 * get_max_partition_share(
        unsalted_df
    )


def test_hot_key_on_both_sides_produces_cartesian_product(spark, as_if_large):
    df = spark.range(400, numPartitions=4).select(
        lit("a").alias("key"), lit(1).alias("part"), "id"
    )
    lookup_df = df.withColumnRenamed("id", "entry")
    assert find_hot_keys(lookup_df, ["key", "part"]) == [("a", 1)]
    assert to_multiset(
        lookup(df, lookup_df, ["key", "part"]).select("id", "entry")
    ) == to_multiset(divmod(n, 400) for n in range(400**2))


def test_hot_key_detection_is_deterministic(spark):
    df = spark.range(ROW_COUNT, numPartitions=4).select((col("id") % 90).alias("key"))
    assert set(find_hot_keys(df, ["key"])) == set(find_hot_keys(df, ["key"])) != set()


def test_salting_by_row_id_distributes_duplicates_and_allows_predicate_pushdown(
    spark, as_if_large
):
    df = materialise(
        create_skewed_df(spark, "line", 29, 2 / 3)
        .withColumn("line", lit(1))
        .coalesce(1)
    )
    lookup_df = create_skewed_df(spark, "entry", None, 0)
    indexed_df = df.withColumn("position", stable_row_id(df))
    joined_df = lookup(
        indexed_df, lookup_df, "key", few_matches=True, spread_by="position"
    ).drop("position")

    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", "left"))
    assert get_max_partition_share(joined_df) < 1 / 3
    assert "LessThan(line,50)" in get_query_plan(joined_df.filter("line < 50"))


def test_detects_hot_keys_for_multiple_columns_in_one_pass(spark, as_if_large):
    code_expr = when(col("line") % 3 == 0, "common").when(
        col("line") % 3 == 1, col("line").cast("string")
    )
    df = materialise(
        create_skewed_df(spark, "line", 29, 2 / 3).withColumn("code", code_expr)
    )
    key_lookup_df = create_skewed_df(spark, "entry", None, 0)
    code_lookup_df = create_dataframe(
        spark,
        "code string, meaning int",
        [("common", 1), ("4", 2), ("4", 3), (None, 4)],
    )
    lookup_tables = {"code": code_lookup_df, "key": key_lookup_df}
    expected_df = df.join(code_lookup_df, "code", "left").join(
        key_lookup_df, "key", "left"
    )
    joined_df = lookup_each(df, lookup_tables)

    assert find_hot_keys_by_column(df, ["key", "code"]) == {
        "key": [(29,)],
        "code": [("common",)],
    }
    assert to_multiset(joined_df.select(expected_df.columns)) == to_multiset(
        expected_df
    )
    assert get_max_partition_share(joined_df) < 1 / 3
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            count_spark_jobs(
                spark, lambda: lookup_each(df, lookup_tables, few_matches=True)
            )
            == 1
        )


def test_broadcast_lookup_skips_hot_key_detection(spark):
    assert (
        count_spark_jobs(
            spark,
            lambda: lookup_each(
                create_skewed_df(spark, "line", 29),
                {"key": create_skewed_df(spark, "entry", 59)},
            ),
        )
        == 0
    )


def test_only_tables_within_the_threshold_are_broadcast(spark):
    assert is_broadcastable(spark.range(1000))
    assert not is_broadcastable(spark.range(10**15))


def test_flags_null_and_unmatched_keys_as_orphans(spark, as_if_large):
    child_df = create_dataframe(
        spark, "a int, b string", [(1, "x"), (1, "x"), (2, "x"), (None, "y"), (1, None)]
    )
    parent_tables = {
        "a": create_dataframe(spark, "id int", [(1,), (1,), (None,)]),
        "b": create_dataframe(spark, "name string", [("x",)]),
    }
    assert to_multiset(flag_orphan_keys(child_df, parent_tables)) == to_multiset(
        [(1, "x", False, False)] * 2
        + [(2, "x", True, False), (None, "y", True, True), (1, None, False, True)]
    )


def test_lookups_on_same_key_share_a_shuffle_without_skew(spark, as_if_large):
    df, first_lookup_df, second_lookup_df = (
        create_skewed_df(spark, value_col, None, 0)
        for value_col in ("line", "first", "second")
    )
    joined_df = lookup(
        lookup(df, first_lookup_df, "key"), second_lookup_df, "key", probe=df
    )

    assert get_query_plan(joined_df).count("- Exchange ") == 3
    assert to_multiset(joined_df) == to_multiset((i,) * 4 for i in range(ROW_COUNT))
