"""Test that medium-sized groups are matched within their partition and yield the same pairs as brute force."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, greatest, least, levenshtein

from starloom.operators import similarity
from tests.support import to_multiset, get_query_plan


@pytest.fixture
def names(spark):
    return (
        spark.range(1, 256)
        .selectExpr("int(log2(id)) AS born", "conv(id * id * 7 % 5000, 10, 3) AS name")
        .distinct()
    )


def assert_matches_brute_force(pairs_df, names_df):
    distance = levenshtein("name", "other")
    expected_df = names_df.join(names_df.toDF("born", "other"), "born").filter(
        (col("name") < col("other")) & (distance <= 2)
    )
    actual_df = pairs_df.select(
        "born", least("text_a", "text_b"), greatest("text_a", "text_b"), "edit_distance"
    )
    assert (
        to_multiset(actual_df)
        == to_multiset(expected_df.withColumn("distance", distance))
        != to_multiset([])
    )


def test_signatures_of_medium_groups_are_not_shuffled(names):
    pairs_df = similarity.find_similar_pairs(names, "born", "name", 2, crowded=20)
    assert not [
        line
        for line in get_query_plan(pairs_df).splitlines()
        if "Exchange" in line and "signature" in line
    ]
    assert_matches_brute_force(pairs_df, names)


def test_finds_all_pairs_in_mix_of_large_and_medium_groups(names, monkeypatch):
    monkeypatch.setattr(similarity, "LOCAL_GROUP", 50)
    assert_matches_brute_force(
        similarity.find_similar_pairs(names, "born", "name", 2), names
    )
