"""Tests for hash tree sharding: rows are distributed by weight, with minimal movement when weights change."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from starloom.llm.queries import shard_manifest
from starloom.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.llm.support import PYTHON_OPERATORS, corpus, write_corpus_folder
from tests.support import to_multiset, get_query_plan

TREE = ShardTree.regular(regions=2, racks=2, shards=4)
NUM_KEYS = 40_000


def shard_transitions(spark, new_tree):
    return to_multiset(
        spark.range(NUM_KEYS).select(TREE.shard_of("id"), new_tree.shard_of("id"))
    )


def reweight_tree(weights):
    return ShardTree(
        tuple(
            replace(shard, weight=weights.get(shard.number, 1.0))
            for shard in TREE.shards
        )
    )


def has_contiguous_slots(assignments):
    sizes = Counter(shard for shard, _ in assignments.elements())
    return assignments == to_multiset(
        (shard, slot) for shard, size in sizes.items() for slot in range(size)
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = reweight_tree({0: 4.0, 5: 0.0, 9: 0.5})
    sizes = Counter(new for _, new in shard_transitions(spark, tree).elements())
    total_weight = sum(shard.weight for shard in tree.shards)
    assert all(
        sizes[shard.number]
        == pytest.approx(NUM_KEYS * shard.weight / total_weight, rel=0.1)
        for shard in tree.shards
    )


def test_adding_shard_moves_rows_only_to_new_shard(spark):
    moved = Counter(
        new
        for old, new in shard_transitions(spark, TREE.grown()).elements()
        if old != new
    )
    assert moved == {16: pytest.approx(NUM_KEYS / 17, rel=0.1)}


def test_rebalancing_is_limited_to_reweighted_subtree(spark):
    within_rack = {
        move
        for move in shard_transitions(spark, reweight_tree({0: 1.5, 1: 0.5}))
        if move[0] != move[1]
    }
    within_region = {
        move
        for move in shard_transitions(spark, reweight_tree({0: 2.0, 4: 0.0}))
        if move[0] != move[1]
    }

    assert within_rack == {(1, 0), (1, 2), (1, 3), (2, 0), (3, 0)}
    assert max(map(max, within_region)) == 7 and not any(
        old < 4 <= new for old, new in within_region
    )


def test_manifest_covers_all_documents_without_python_udfs(spark, tmp_path):
    texts = [None, "", "é🙂", "long " * 500_000, *["same"] * 300]
    manifest = shard_manifest(spark, write_corpus_folder(tmp_path, enumerate(texts)))
    contents = [(text or "").encode() for text in texts]

    assert to_multiset(
        manifest.select("doc_id", "size", "text_crc32", "law")
    ) == to_multiset(
        (doc_id, len(content) + 1, crc32(content), "key")
        for doc_id, content in enumerate(contents)
    )
    assert has_contiguous_slots(to_multiset(manifest.select("shard", "slot")))
    assert {
        new
        for old, new in to_multiset(manifest.select("shard", "grown_shard"))
        if old != new
    } == {16}
    assert not any(
        operator in get_query_plan(manifest) for operator in PYTHON_OPERATORS
    )


def test_slots_for_null_and_duplicate_rows_are_independent_of_partitioning(
    spark, as_if_large
):
    docs = corpus(
        spark,
        [
            (None, "a"),
            (None, None),
            (1, "a"),
            (1, "a"),
            (1, "b"),
            *((n, "") for n in range(2, 60)),
        ],
    )
    sharded = assign_shards(docs, TREE)

    assert sorted(sharded.columns) == sorted(docs.columns)
    assert has_contiguous_slots(to_multiset(sharded.select("shard", "slot")))
    assert to_multiset(sharded) == to_multiset(assign_shards(docs.repartition(5), TREE))
    assert assign_shards(corpus(spark, []), TREE).isEmpty()


def test_hot_key_stays_in_one_shard_and_is_written_in_slot_order(
    spark, tmp_path, as_if_large
):
    docs = spark.range(3000).select(
        col("id").alias("doc_id"), lit("hot").alias("source")
    )
    write_shards(assign_shards(docs, TREE, key="source"), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))

    assert len(files) > 1 == len({file.parent for file in files})
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(3000))


@pytest.mark.parametrize("weights", [[], [0.0], [1.0, -1.0]])
def test_shard_tree_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        ShardTree(
            tuple(
                Shard(number, "region", "rack", weight)
                for number, weight in enumerate(weights)
            )
        )
