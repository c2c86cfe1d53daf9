"""Tests for connected components, the edit-distance join and basket counts against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, concat, lit, md5

from starloom.operators.baskets import Baskets
from starloom.operators.components import find_component_roots, build_group_edges
from starloom.operators.similarity import find_similar_pairs
from tests.support import to_multiset, create_dataframe


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    previous_costs[j + 1] + 1,
                    previous_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def add_typos(text, num_edits, rng):
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *"abé🙂"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def generate_random_baskets():
    rng = random.Random(3)
    sizes = [1, 2, 2, 3, 3, 4] * 8 + [7, 8, 9, 10, 11, 12, 12]
    return [rng.sample("abcdefghijk🙂", size) for size in sizes]


def create_baskets_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return create_dataframe(
        spark, "basket int, item string", [*rows, *rows[:20], (0, None), (None, "a")]
    )


def test_component_root_is_minimum_node_id(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(-500, 500), 160)
    chain = nodes[:60]
    star = nodes[60:110]
    cyclic = nodes[110:140]
    sorted_chain = sorted(nodes[140:])
    edges = [
        *pairwise(chain),
        *pairwise(sorted_chain),
        *((max(star), leaf) for leaf in star),
    ]
    edges += [
        *pairwise(cyclic),
        *(rng.choices(cyclic, k=2) for _ in range(40)),
        (900, 900),
        edges[0],
    ]

    expected = [
        (node, min(component))
        for component in (chain, star, cyclic, sorted_chain)
        for node in sorted(component)[1:]
    ]
    assert to_multiset(
        find_component_roots(create_dataframe(spark, "a long, b long", edges))
    ) == to_multiset(expected)


def test_group_edges_connect_members_to_minimum_id(spark, as_if_large):
    members_df = create_dataframe(
        spark,
        "name string, id long",
        [("a", 3), ("a", 1), ("a", 2), ("b", 4), (None, 5), (None, 6)],
    )
    assert to_multiset(build_group_edges(members_df, "id")) == to_multiset(
        [(1, 2), (1, 3)]
    )


@pytest.mark.parametrize("crowded", [1, 100])
@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_similarity_join_matches_brute_force(spark, max_edits, crowded):
    # Synthetic data: random strings with intentional typos.
    rng = random.Random(max_edits)
    originals = [
        "".join(rng.choices("abcdeé🙂 ", k=length)) for length in [*range(16), 23, 60]
    ]
    groups = {
        group: sorted(
            {add_typos(text, rng.randint(0, max_edits), rng) for _ in range(25)},
            key=lambda t: (len(t), t),
        )
        for group, text in enumerate(originals)
    }
    rows = [(group, text) for group, texts in groups.items() for text in texts]
    all_pairs = [
        (group, a, b, edit_distance(a, b))
        for group, texts in groups.items()
        for a, b in combinations(texts, 2)
    ]

    names_df = create_dataframe(
        spark,
        "born int, name string",
        [*rows, *rows[:9], (None, "a"), (None, "b"), (0, None)],
    )
    pairs_df = find_similar_pairs(names_df, "born", "name", max_edits, crowded)
    assert to_multiset(pairs_df) == to_multiset(
        pair for pair in all_pairs if pair[3] <= max_edits
    )


def test_similarity_join_avoids_all_pairs_comparison_for_large_group(spark):
    names_df = spark.range(60_000).select(
        lit(1).alias("born"), md5(col("id").cast("string")).alias("name")
    )
    typos_df = (
        names_df.orderBy("name").limit(5).withColumn("name", concat(lit("xy"), "name"))
    )
    assert to_multiset(
        find_similar_pairs(names_df.union(typos_df), "born", "name", 2).select(
            "edit_distance"
        )
    ) == to_multiset([(2,)] * 5)


@pytest.mark.parametrize(("max_edits", "hot"), [(1, 2), (2, 30)])
def test_similarity_join_matches_brute_force_when_hot_signatures_are_split_and_tiled(
    spark, max_edits, hot
):
    # Synthetic data: names sharing a long first name, with intentional typos.
    rng = random.Random(hot)
    names = [
        "maximiliane " + "".join(rng.choices("ab🙂", k=rng.randint(0, 5)))
        for _ in range(250)
    ]
    texts = sorted(
        {*names, *(add_typos(name, 2, rng) for name in names[:40])},
        key=lambda text: (len(text), text),
    )
    all_pairs = [(1, a, b, edit_distance(a, b)) for a, b in combinations(texts, 2)]

    names_df = create_dataframe(
        spark, "born int, name string", [(1, text) for text in texts]
    )
    pairs_df = find_similar_pairs(
        names_df, "born", "name", max_edits, crowded=1, hot=hot
    )
    assert to_multiset(pairs_df) == to_multiset(
        pair for pair in all_pairs if pair[3] <= max_edits
    )


def test_similarity_join_avoids_all_pairs_comparison_for_long_common_prefix(spark):
    last_name = md5(col("id").cast("string")).substr(1, 12)
    full_name = concat(lit("maria de los angeles guadalupe concepcion "), last_name)
    names_df = spark.range(50_000).select(lit(1).alias("born"), full_name.alias("name"))
    typos_df = (
        names_df.orderBy("name").limit(5).withColumn("name", concat("name", lit("xy")))
    )
    pairs_df = find_similar_pairs(names_df.union(typos_df), "born", "name", 2)
    assert to_multiset(
        pairs_df.filter(col("text_b").endswith("xy")).select("edit_distance")
    ) == to_multiset([(2,)] * 5)


@pytest.mark.parametrize(("block_items", "min_baskets"), [(100, 8), (3, 8), (3, 3)])
def test_frequent_pair_counts_are_exact_for_any_block_size(
    spark, block_items, min_baskets
):
    baskets = generate_random_baskets()
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    pairs_df = Baskets(create_baskets_df(spark, baskets), block_items).frequent_pairs(
        min_baskets
    )
    assert to_multiset(pairs_df) == to_multiset(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )


def test_large_basket_is_counted_without_exploding_all_pairs(spark):
    large_basket_df = spark.range(200_000).select(
        lit(-1).alias("basket"), col("id").alias("item")
    )
    small_baskets_df = create_dataframe(
        spark,
        "basket int, item long",
        [(basket, item) for basket in range(4) for item in (7, 8, -9)],
    )
    assert to_multiset(
        Baskets(large_basket_df.union(small_baskets_df)).frequent_pairs(5)
    ) == to_multiset([(7, 8, 5)])


def test_finds_frequent_itemsets_of_all_sizes(spark):
    baskets = generate_random_baskets()
    itemset_counts = Counter()
    for items in baskets:
        itemset_counts.update(
            itemset
            for size in range(2, len(items) + 1)
            for itemset in combinations(sorted(items), size)
        )
    expected = [
        (itemset, count) for itemset, count in itemset_counts.items() if count >= 6
    ]

    assert max(len(itemset) for itemset, _ in expected) >= 4
    assert to_multiset(
        Baskets(create_baskets_df(spark, baskets)).frequent_sets(6)
    ) == to_multiset(expected)
