"""Exact item co-occurrence counts for market basket analysis, for baskets of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_union,
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from starloom.operators.frames import union_all
from starloom.operators.latest import top_per_key
from starloom.operators.lookup import lookup
from starloom.operators.profiling import key_counts
from starloom.sources.scratch import materialise, materialise_all

ITEMS_PER_BLOCK = 128
PAIR_COLUMNS = ["item_a", "item_b"]


class Baskets:
    """Deduplicated ``(basket, item)`` rows of a two-column DataFrame, materialised with per-item and basket counts."""

    def __init__(self, rows: DataFrame, items_per_block: int = ITEMS_PER_BLOCK) -> None:
        self.block_items = items_per_block
        self.members = materialise(rows.toDF("basket", "item").dropna().distinct())
        self.items, self.sizes = materialise_all(
            key_counts(self.members, ["item"], "baskets"),
            key_counts(self.members, ["basket"], "size"),
        )

    def count(self) -> int:
        """Return the number of baskets."""
        return self.sizes.count()

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return the pairs ``item_a < item_b`` found in at least ``min_baskets`` baskets, counted in ``baskets``."""
        return self._pairs_among(self.members, min_baskets)

    def frequent_sets(self, min_baskets: int) -> DataFrame:
        """Return the itemsets of two or more items found in at least ``min_baskets`` baskets.

        Each row holds the sorted ``items`` and their support count in ``baskets``.

        Each pass extends the itemsets by one item, which must form a frequent pair with every existing member.
        Each basket is held as an array of its frequent items. If ``min_baskets`` is a fixed fraction of all
        baskets, there are at most (mean basket size / fraction) frequent items, regardless of data volume.
        """
        frequent_items = materialise(self.items.filter(col("baskets") >= min_baskets))
        members = (
            lookup(self.members, frequent_items, "item", few_matches=True)
            .dropna()
            .drop("baskets")
        )
        pairs = materialise(self._pairs_among(members, min_baskets))
        paired_items = pairs.groupBy(col("item_a").alias("item")).agg(
            collect_list("item_b").alias("partners")
        )

        basket_items = members.groupBy("basket").agg(
            sort_array(collect_list("item")).alias("options")
        )
        weighted_baskets = materialise(
            key_counts(
                basket_items.filter(F.size("options") > 2), ["options"], "baskets"
            )
        )
        empty_itemsets = weighted_baskets.withColumn("items", F.slice("options", 1, 0))

        results = [pairs.select(array(*PAIR_COLUMNS).alias("items"), "baskets")]
        frequent_itemsets = _extend_itemsets(
            _extend_itemsets(empty_itemsets, paired_items), paired_items
        )
        while True:
            candidates = materialise(
                _sum_basket_counts(
                    _extend_itemsets(frequent_itemsets, paired_items),
                    ["items", "options"],
                )
            )
            if candidates.isEmpty():
                return union_all(results)
            results.append(
                _sum_basket_counts(candidates, ["items"]).filter(
                    col("baskets") >= min_baskets
                )
            )
            frequent_itemsets = candidates.join(results[-1], "items", "left_semi")

    def _pairs_among(self, members: DataFrame, min_baskets: int) -> DataFrame:
        oversized = self.sizes.filter(col("size") > self.block_items)
        if oversized.isEmpty():
            occurrences = _pairs_within_blocks(_split_into_blocks(members, lit(1)))
        else:
            members_with_size = lookup(
                members, materialise(oversized), "basket", few_matches=True
            )
            occurrences = self._pairs_sparing_the_largest(
                members_with_size, min_baskets
            )
        return _sum_basket_counts(occurrences, PAIR_COLUMNS).filter(
            col("baskets") >= min_baskets
        )

    def _pairs_sparing_the_largest(
        self, members: DataFrame, min_baskets: int
    ) -> DataFrame:
        """Return all occurrences of candidate pairs without expanding each item's largest baskets.

        ``size`` is non-null only for members of oversized baskets.

        Candidate generation excludes up to ``min_baskets - 1`` oversized baskets per item, largest first. Neither
        item of a frequent pair excludes the pair's smallest basket, so the remaining baskets yield every frequent
        pair. Excluded baskets are never expanded into pairs; they are only checked for existing candidates.
        """
        size = col("size")
        oversized = materialise(members.filter(size.isNotNull()))
        excluded = materialise(
            top_per_key(
                oversized,
                ["item"],
                [size.desc(), asc("basket")],
                min_baskets - 1,
                "rank",
            )
        )
        remaining = oversized.join(excluded, ["basket", "item"], "left_anti")

        unsplit = _split_into_blocks(members.filter(size.isNull()), lit(1))
        split = _split_into_blocks(remaining, ceil(size / self.block_items))
        occurrences = union_all(
            [
                _pairs_within_blocks(unsplit),
                _pairs_within_blocks(split),
                _pairs_across_blocks(split),
            ]
        )
        candidates = materialise(_sum_basket_counts(occurrences, PAIR_COLUMNS))
        return candidates.union(_excluded_basket_pairs(candidates, excluded, oversized))


def _extend_itemsets(itemsets: DataFrame, paired_items: DataFrame) -> DataFrame:
    """Extend each itemset by each of its ``options``, keeping only the options that also pair with the new item."""
    extended = lookup(
        itemsets.withColumn("item", explode("options")),
        paired_items,
        "item",
        few_matches=True,
    )
    return extended.select(
        array_append("items", col("item")).alias("items"),
        array_intersect("options", "partners").alias("options"),
        "baskets",
    )


def _sum_basket_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("baskets").alias("baskets"))


def _split_into_blocks(members: DataFrame, num_blocks: Column) -> DataFrame:
    """Hash each basket's items into ``num_blocks`` blocks, so that no row holds more than one block."""
    block = pmod(xxhash64("item"), num_blocks).alias("block")
    return members.groupBy("basket", num_blocks.alias("blocks"), block).agg(
        collect_list("item").alias("items")
    )


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    pairs = blocks.withColumn("item_a", explode("items")).select(
        "item_a", explode("items").alias("item_b")
    )
    return pairs.filter(col("item_a") < col("item_b")).withColumn("baskets", lit(1))


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    """Generate cross-block item pairs, using one join key per block pair to distribute a basket across tasks."""
    block = col("block")
    other = col("other")
    last_block = col("blocks") - 1
    replicas = blocks.filter(last_block > 0).withColumn(
        "other", explode(sequence(lit(0), last_block))
    )
    lower = (
        replicas.filter(block < other)
        .select("basket", block, other, "items")
        .toDF("basket", "low", "high", "left")
    )
    upper = (
        replicas.filter(block > other)
        .select("basket", other, block, "items")
        .toDF("basket", "low", "high", "right")
    )
    return (
        lower.join(upper.hint("merge"), ["basket", "low", "high"])
        .select(explode("left").alias("one"), "right")
        .select("one", explode("right").alias("another"))
        .select(least("one", "another"), greatest("one", "another"), lit(1))
        .toDF(*PAIR_COLUMNS, "baskets")
    )


def _excluded_basket_pairs(
    pairs: DataFrame, excluded: DataFrame, members: DataFrame
) -> DataFrame:
    """Return one row for each basket that contains both items of a pair but was excluded for either item."""
    excluded_by_item = excluded.groupBy("item").agg(collect_list("basket"))
    candidates = pairs
    for item in PAIR_COLUMNS:
        candidates = lookup(
            candidates,
            excluded_by_item.toDF(item, f"{item}_aside"),
            item,
            few_matches=True,
            probe=pairs,
        )
    excluded_baskets = array_union(
        *(coalesce(f"{item}_aside", array()) for item in PAIR_COLUMNS)
    )
    occurrences = candidates.select(
        *PAIR_COLUMNS, explode(excluded_baskets).alias("basket")
    )
    for item in PAIR_COLUMNS:
        occurrences = occurrences.join(
            members.select("basket", col("item").alias(item)),
            ["basket", item],
            "left_semi",
        )
    return occurrences.select(*PAIR_COLUMNS, lit(1).alias("baskets"))
