"""Tests for HyperMinHash sketches, and near-duplicate grouping against an all-pairs reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from starloom.llm import corpus as corpus_helpers
from starloom.llm import near_dedup, tiles
from starloom.llm.hyperminhash import SimilarityRule, estimate_jaccard, build_sketch
from starloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from starloom.llm.queries import near_duplicate_groups
from starloom.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from tests.llm.support import (
    corpus,
    write_corpus_folder,
    generate_random_words,
    read_sample_rows,
)
from tests.support import to_multiset, create_dataframe, connect_duckdb


def overlapping_sets(rng, num_shared, num_exclusive):
    hashes = rng.integers(0, 2**64, num_shared + 2 * num_exclusive, np.uint64)
    return hashes[: num_shared + num_exclusive], hashes[num_exclusive:]


def estimate_similarity(left, right):
    return estimate_jaccard(
        build_sketch(left), len(left), build_sketch(right)[None], np.array([len(right)])
    )[0]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for position, word in zip(
        rng.sample(range(len(words)), num_edits), generate_random_words(rng, num_edits)
    ):
        words[position] = word
    return words


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 5 << 56 | 0b0001_0000000011 << 38
    registers = build_sketch(np.array([min_hash, min_hash | 1 << 50], np.uint64))
    assert np.flatnonzero(registers).tolist() == [5] and divmod(
        int(registers[5]), 1024
    ) == (4, 1023 - 0b11)


@pytest.mark.parametrize("union", [20, 1000, 200_000])
def test_estimates_are_unbiased_for_sets_of_any_size(union):
    rng = np.random.default_rng(1)
    estimates = [
        estimate_similarity(*overlapping_sets(rng, union * 8 // 10, union // 10))
        for _ in range(40)
    ]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.015)


def test_estimate_corrects_for_random_collisions():
    rng = np.random.default_rng(2)
    sketches = np.array(
        [build_sketch(rng.integers(0, 2**64, 5000, np.uint64)) for _ in range(150)]
    )
    collision_rate = np.mean(
        [(left == right).mean() for left, right in combinations(sketches, 2)]
    )
    correction = (
        1 - estimate_jaccard(sketches[0], 5000, sketches[:1], np.array([5000]))[0]
    )
    assert correction == pytest.approx(collision_rate, rel=0.2)


@pytest.mark.parametrize("union", [10, 100, 3000])
def test_pairs_exactly_at_the_threshold_reach_verification(union):
    rng = np.random.default_rng(3)
    rule = SimilarityRule()
    for _ in range(300):
        left, right = overlapping_sets(rng, union * 8 // 10, union // 10)
        sketches = np.array([build_sketch(left), build_sketch(right)])
        assert np.equal(*rule.band_keys(sketches)).any()
        assert rule.may_link(
            sketches[0], len(left), sketches[1:], np.array([len(right)])
        )[0]


def test_groups_match_all_pairs_reference_when_buckets_span_many_tiles(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(tiles, "BLOCK_WEIGHT", 24 * tiles.SKETCH_WEIGHT)
    monkeypatch.setattr(corpus_helpers, "BROADCAST_ROWS", 0)
    # Mutate the texts to produce variants on both sides of the similarity threshold and a chain of small edits.
    rng = random.Random(4)
    original = generate_random_words(rng, 80)
    chain = [generate_random_words(rng, 60)]
    passage = generate_random_words(rng, 30)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    variants = [
        apply_random_edits(rng, original, rng.randint(1, 7)) for _ in range(250)
    ]
    shared_prefix_docs = [
        passage + generate_random_words(rng, rng.randint(2, 12)) for _ in range(60)
    ]
    texts = [
        " ".join(words)
        for words in rng.sample(variants + chain + shared_prefix_docs, 336)
    ]
    texts += [text for (text,) in read_sample_rows("sf0.001", "documents", "text")] + [
        "hot copy"
    ] * 100
    texts += [
        None,
        "",
        " \n",
        "one",
        "ONE\t",
        "É x",
        "é x",
        "a b c d e",
        "a b c d e f",
        "p q r s",
        "p q r s t",
    ]
    folder = write_corpus_folder(tmp_path, enumerate(texts))
    result = near_duplicate_groups(spark, folder)
    expected = connect_duckdb(folder).sql(NEAR_DUPLICATE_GROUPS_SQL)

    assert result.columns == expected.columns
    assert to_multiset(result) == to_multiset(expected.fetchall())


def test_skips_comparisons_within_largest_connected_component(spark):
    weight = tiles.BLOCK_WEIGHT // 50
    singletons = range(2000, 2010)
    rows = [
        (bucket, node, node if node in singletons else 0, weight)
        for bucket in (1, 2)
        for node in range(2010)
    ]
    assignments = tiles.exhaustive_tiles(
        create_dataframe(
            spark, "bucket long, node long, component long, weight int", rows
        )
    ).collect()
    tile_sizes = Counter(tuple(row.tile) for row in assignments)

    assert (
        len(assignments) == 2000 + 10 * len(tile_sizes)
        and max(tile_sizes.values()) < 100
    )
    assert {row.node for row in assignments if row.left} == set(singletons)


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    rng, assignments = random.Random(6), []
    boilerplate = generate_random_words(rng, 100)
    texts = [
        " ".join(boilerplate + generate_random_words(rng, 30)) for _ in range(3000)
    ]

    def spy_exhaustive_tiles(buckets):
        assignments.append(tiles.exhaustive_tiles(buckets))
        return assignments[-1]

    monkeypatch.setattr(near_dedup, "exhaustive_tiles", spy_exhaustive_tiles)
    result = find_near_duplicates(
        corpus(spark, enumerate([*texts, texts[7] + " again"]))
    )

    assert to_multiset(
        result.filter("NOT kept").select("doc_id", "component_id")
    ) == to_multiset([(3000, 7)])
    # The remaining candidates are pairs whose non-boilerplate registers collide by chance.
    assert assignments[0].count() < len(texts)


def test_keeps_one_complete_row_per_duplicate_group(spark):
    rng = random.Random(5)
    prefix = " ".join(generate_random_words(rng, 100_000))
    suffix = " ".join(generate_random_words(rng, 40_000))
    expected = [
        (1, prefix),
        (3, f"{prefix} {suffix}"),
        (4, "twice"),
        (4, "reused id"),
        (5, None),
        (6, None),
        (None, "x"),
    ]
    docs = corpus(
        spark, [*expected, (2, prefix + " more"), (4, "twice"), (None, "TWICE")]
    )
    deduplicated = drop_near_duplicates(docs)

    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(expected)


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicates(corpus(spark, [])).isEmpty()
