"""Candidate pair generation for record linkage, using blocking without enumerating all pairs in a block.

Accounts that match on every compared field form one *profile*, represented by the lowest customer id. Two profiles
are a candidate pair if they have

- the same birthdate, and names within edit distance 3;
- birthdates that differ in one digit, and either the same name, or the same country and names at edit distance 1;
- the same country and names within edit distance 1, where either birthdate is missing.

The remaining pairs with the same country and such names all have the same comparison pattern, so a spanning set
gives the same connectivity as all pairs. Spanning sets are also used for accounts that share a customer number:
one for the whole group, and one for each subgroup that agrees on a field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    greatest,
    isnull,
    least,
    lit,
    overlay,
    struct,
    to_json,
)

from starloom.operators.components import build_group_edges
from starloom.operators.frames import union_all
from starloom.operators.lookup import lookup
from starloom.operators.profiling import key_counts
from starloom.operators.similarity import find_similar_pairs
from starloom.session import run_concurrently
from starloom.sources.scratch import materialise

FIELDS = ("first_name", "last_name", "birthdate", "country")
EDITS_WITHIN_BIRTHDATE = 3
EDITS_WITHIN_COUNTRY = 1
# 1-based positions of the digits in yyyy-MM-dd.
DATE_DIGIT_POSITIONS = (1, 2, 3, 4, 6, 7, 9, 10)


def deduplicate_profiles(accounts_df: DataFrame) -> DataFrame:
    """Return each distinct profile that has a non-null ``name``, with its lowest ``customer_id``."""
    return (
        accounts_df.dropna(subset="name")
        .groupBy("name", *FIELDS)
        .agg(F.min("customer_id").alias("customer_id"))
    )


def generate_candidate_pairs(
    accounts_df: DataFrame, profiles_df: DataFrame, numbers_df: DataFrame
) -> DataFrame:
    """Return distinct ``low, high`` id pairs from materialised accounts, their profiles and their customer numbers."""
    profile_key = to_json(struct(*FIELDS)).alias("profile")
    blocking_rules = [
        lambda: _block_by_birthdate(profiles_df),
        lambda: _block_by_name(profiles_df),
        lambda: _block_by_customer_number(accounts_df, numbers_df),
        lambda: build_group_edges(
            accounts_df.dropna(subset="name").select(profile_key, "customer_id"),
            "customer_id",
        ),
    ]
    pairs_df = union_all(
        df.toDF("one", "other")
        for df in run_concurrently(accounts_df.sparkSession, blocking_rules)
    )
    ordered_df = pairs_df.select(
        least("one", "other").alias("low"), greatest("one", "other").alias("high")
    )
    return ordered_df.filter(col("low") != col("high")).distinct()


def _find_similar_name_pairs(
    profiles_df: DataFrame, blocking_key: str, max_edits: int
) -> DataFrame:
    """Return similar name pairs within each block, plus a self-pair for each name shared by multiple profiles."""
    duplicates_df = key_counts(
        profiles_df.dropna(subset=blocking_key), [blocking_key, "name"]
    ).filter(col("row_count") > 1)
    similar_df = find_similar_pairs(profiles_df, blocking_key, "name", max_edits).drop(
        "edit_distance"
    )
    return materialise(
        similar_df.union(duplicates_df.select(blocking_key, "name", "name")).toDF(
            blocking_key, "name", "sought"
        )
    )


def _block_by_birthdate(profiles_df: DataFrame) -> DataFrame:
    probe_df = profiles_df.join(
        _find_similar_name_pairs(profiles_df, "birthdate", EDITS_WITHIN_BIRTHDATE),
        ["birthdate", "name"],
    )
    index_df = profiles_df.select("customer_id", "name", "birthdate")
    return _join_on_name_and_key(
        probe_df.select("customer_id", "sought", "birthdate"), index_df
    )


def _block_by_name(profiles_df: DataFrame) -> DataFrame:
    name_pairs_df = _find_similar_name_pairs(
        profiles_df, "country", EDITS_WITHIN_COUNTRY
    )
    symmetric_pairs_df = name_pairs_df.union(
        name_pairs_df.select("country", "sought", "name")
    ).distinct()
    masked_birthdates = explode(
        array(*(overlay("birthdate", lit("?"), pos) for pos in DATE_DIGIT_POSITIONS))
    )
    expanded_df = profiles_df.join(symmetric_pairs_df, ["country", "name"])
    probe_dfs = [
        profiles_df.select("customer_id", "name", masked_birthdates),
        expanded_df.filter(col("sought") != col("name")).select(
            "customer_id", "sought", masked_birthdates
        ),
        expanded_df.select("customer_id", "sought", "country"),
    ]
    # For each name and country, index the profile without a birthdate and the lowest-id profile with one.
    anchors_df = profiles_df.groupBy("name", "country", isnull("birthdate")).agg(
        F.min("customer_id").alias("customer_id")
    )
    index_dfs = [probe_dfs[0], anchors_df.select("customer_id", "name", "country")]
    return _join_on_name_and_key(
        *(
            union_all(df.toDF("id", "name", "key") for df in dfs)
            for dfs in (probe_dfs, index_dfs)
        )
    )


def _block_by_customer_number(
    accounts_df: DataFrame, numbers_df: DataFrame
) -> DataFrame:
    shared_numbers_df = materialise(
        key_counts(numbers_df, ["number"]).filter(col("row_count") > 1)
    )
    matched_df = numbers_df.join(shared_numbers_df, "number", "left_semi").join(
        accounts_df, "customer_id"
    )
    blocking_keys = array(
        lit(""), *(concat(lit(f"{field}="), field) for field in FIELDS)
    )
    blocks_df = materialise(
        matched_df.select(
            "number", explode(blocking_keys).alias("agreement"), "customer_id"
        ).dropna()
    )
    return build_group_edges(blocks_df, "customer_id")


def _join_on_name_and_key(probe_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Join two ``(id, name, key)`` DataFrames on name and key, and return the matching id pairs."""
    left_df = probe_df.toDF("one", "name", "key").dropna()
    right_df = index_df.toDF("other", "name", "key").dropna()
    return lookup(left_df, right_df, ["name", "key"]).select("one", "other").dropna()
