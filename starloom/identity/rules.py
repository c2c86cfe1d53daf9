"""Deterministic record linkage on customer numbers, names and birthdates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    least,
    lit,
    lower,
    struct,
    when,
)

from starloom.functions.text import UNKNOWN, normalise_code
from starloom.operators.components import find_component_roots, build_group_edges
from starloom.operators.frames import union_all
from starloom.operators.lookup import lookup
from starloom.operators.profiling import key_counts
from starloom.operators.similarity import find_similar_pairs
from starloom.plans.gold import CUSTOMER_COLUMNS
from starloom.quality.suites import EARLIEST_BIRTHDATE
from starloom.sources.scratch import materialise, materialise_all

MAX_NAME_EDITS = 2
SURVIVORSHIP_ATTRIBUTES = [
    name for name in CUSTOMER_COLUMNS if name not in ("customer_id", "create_date")
]


def get_customer_numbers(raw_df: DataFrame) -> DataFrame:
    """Return distinct pairs of customer id and trimmed, uppercased customer number from the raw records."""
    numbers_df = raw_df.select(
        col("cst_id").alias("customer_id"),
        normalise_code(col("cst_key")).alias("number"),
    )
    return numbers_df.filter(
        col("customer_id").isNotNull() & (col("number") != "")
    ).distinct()


def get_personal_details(
    customers_df: DataFrame, demographics_df: DataFrame
) -> DataFrame:
    """Return one row per valid birthdate for each silver customer with a full name, with names lowercased."""
    names_df = customers_df.filter(
        (col("cst_firstname") != "") & (col("cst_lastname") != "")
    ).select(
        col("cst_id").alias("customer_id"),
        col("cst_key").alias("cid"),
        lower("cst_firstname").alias("first_name"),
        lower("cst_lastname").alias("last_name"),
    )
    birthdates_df = (
        demographics_df.filter(col("bdate") >= EARLIEST_BIRTHDATE)
        .select("cid", "bdate")
        .distinct()
    )
    return (
        lookup(names_df, birthdates_df, "cid", few_matches=True)
        .filter(col("bdate").isNotNull())
        .drop("cid")
    )


def find_near_duplicates(
    details_df: DataFrame, max_edits: int = MAX_NAME_EDITS
) -> DataFrame:
    """Find all customer pairs with the same birthdate and full names within edit distance ``max_edits``.

    Distinct names are matched first and then joined back to customer ids, so the cost of a frequent name
    is limited to the pairs it adds to the result.
    """
    full_name = concat_ws(" ", "first_name", "last_name").alias("name")
    customers_df = materialise(details_df.select("bdate", full_name, "customer_id"))
    duplicates_df = key_counts(customers_df, ["bdate", "name"]).filter(
        col("row_count") > 1
    )
    name_pairs_df = find_similar_pairs(customers_df, "bdate", "name", max_edits).union(
        duplicates_df.select("bdate", "name", "name", lit(0))
    )
    left_df = materialise(
        lookup(
            materialise(name_pairs_df),
            customers_df.toDF("bdate", "text_a", "one"),
            ["bdate", "text_a"],
        )
    )
    return (
        lookup(
            left_df, customers_df.toDF("bdate", "text_b", "other"), ["bdate", "text_b"]
        )
        .filter(col("one") != col("other"))
        .select(least("one", "other"), greatest("one", "other"), "edit_distance")
        .toDF("customer_id_a", "customer_id_b", "edit_distance")
        .distinct()
    )


def build_identity_clusters(raw_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Map each customer id to the lowest id in its connected component, linking on shared numbers or equal details."""
    match_key_dfs = materialise_all(get_customer_numbers(raw_df), details_df)
    edges_df = union_all(build_group_edges(df, "customer_id") for df in match_key_dfs)
    members_df = find_component_roots(edges_df).toDF("customer_id", "master_id")
    sizes_df = members_df.groupBy("master_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    masters_df = sizes_df.withColumn("customer_id", col("master_id"))
    clusters_df = lookup(
        members_df, sizes_df, "master_id", few_matches=True
    ).unionByName(masters_df)

    ids_df = raw_df.select(col("cst_id").alias("customer_id")).dropna().distinct()
    return ids_df.join(clusters_df, "customer_id", "left").select(
        "customer_id",
        coalesce("master_id", "customer_id").alias("master_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def build_golden_records(clusters_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Build one record per cluster from the latest known value of each attribute in the customer dimension."""

    def get_latest_known_value(col_name: str) -> Column:
        is_known = ~col(col_name).cast("string").isin("", UNKNOWN)
        return F.max(when(is_known, struct("create_date", "customer_key", col_name)))[
            col_name
        ].alias(col_name)

    cleansed_df = customers_df.withColumn(
        "birthdate", when(col("birthdate") >= EARLIEST_BIRTHDATE, col("birthdate"))
    )
    return (
        lookup(cleansed_df, clusters_df, "customer_id", few_matches=True)
        .groupBy("master_id", col("cluster_size").alias("account_count"))
        .agg(*map(get_latest_known_value, SURVIVORSHIP_ATTRIBUTES))
    )
