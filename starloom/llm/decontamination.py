"""Detect benchmark items in a corpus, even when their numbers, names and units have been changed.

Items and documents are normalised to templates, whose token windows are joined on their hashes. Aligned matching
windows form an occurrence. An occurrence is a leak if enough of it is verbatim, or if enough of the template matches
and the slots are filled consistently, meaning that item values map one-to-one to document values.

A single changed word can break every window of a short item. Its first and last windows are therefore also joined
with a gap (a wildcard) at each offset, so the tokens on both sides of the change still match wherever it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    lag,
    least,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starloom.llm.arrays import NO_GAP, lengths_to_offsets
from starloom.llm.bloom import BloomFilter
from starloom.llm.corpus import broadcast_if_small, row_key, sanitise_text, exclude_rows
from starloom.llm.templates import NAME, NUMBER, WINDOW_SCHEMA, WORD, Tokens
from starloom.llm.workers import map_batches
from starloom.sources.scratch import materialise

# A window with placeholders needs this many fixed tokens, or any list of numbers or names would match it.
MIN_FIXED_TOKENS = 3


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for classifying a match as a leak.

    Attributes:
        window: window size in tokens. A shorter item forms a single window.
        shortest_item: minimum item length in tokens. Shorter items occur by chance and are never matched.
        enough_tokens: number of matched item tokens required for a leak.
        enough_share: fraction of an item's tokens required instead, when that is below ``enough_tokens``.
        template_share: minimum item coverage additionally required of a non-verbatim match.
        consistency: minimum slot consistency of a non-verbatim match.
    """

    window: int = 8
    shortest_item: int = 5
    enough_tokens: int = 13
    enough_share: float = 0.7
    template_share: float = 0.5
    consistency: float = 0.8


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Find every occurrence of the benchmark's ``item_id, text`` rows in the documents.

    Null and empty texts on either side match nothing, and long texts are searched in full. Items with identical
    text are reported under their lowest id. Documents with the same id and text are reported once. Other columns
    are ignored, and the result is empty if either input is empty.

    Returns:
        ``doc_id`` and ``item_id``; ``start`` and ``end``, as code point offsets into the document; ``verbatim``;
        ``coverage``, the fraction of the item's tokens that matched; ``slot_consistency``; and ``row_key``.
    """
    item_windows = materialise(_build_item_windows(items, rule))
    matches = (
        _build_candidate_windows(docs, item_windows)
        .alias("doc")
        .join(item_windows.alias("item"), "hash")
    )
    occurrences = _group_matches_by_alignment(matches, rule.window)

    min_tokens = least(lit(rule.enough_tokens), col("tokens") * rule.enough_share)
    is_verbatim = col("verbatim_tokens") >= min_tokens
    coverage = col("matched_tokens") / col("tokens")
    is_template_match = (col("matched_tokens") >= min_tokens) & (
        coverage >= rule.template_share
    )
    return occurrences.filter(
        is_verbatim | is_template_match & (col("slot_consistency") >= rule.consistency)
    ).select(
        "row_key.doc_id",
        "item.item_id",
        "start",
        "end",
        is_verbatim.alias("verbatim"),
        coverage.alias("coverage"),
        "slot_consistency",
        "row_key",
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and ``n_items``, the number of items it contains.

    ``item_id``, ``coverage`` and ``verbatim`` describe the leak with the highest coverage, with ties broken by the
    lowest item id. They are null for a clean document.
    """
    top_leak = F.min(struct(-col("coverage"), "item_id", "coverage", "verbatim"))
    leaks = find_leaks(docs, items, rule).groupBy("row_key")
    leak_stats = materialise(
        leaks.agg(
            count_distinct(struct("item_id")).alias("n_items"), top_leak.alias("leak")
        )
    )
    return (
        docs.select(row_key(docs).alias("row_key"))
        .join(broadcast_if_small(leak_stats), "row_key", "left")
        .select(
            "row_key.doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "leak.item_id",
            "leak.coverage",
            "leak.verbatim",
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    return exclude_rows(
        docs, materialise(find_leaks(docs, items, rule).select("row_key").distinct())
    )


def _build_item_windows(items: DataFrame, rule: LeakRule) -> DataFrame:
    def select_windows(
        tokens: Tokens, width: int, view: int, gap: int, hashes: np.ndarray
    ) -> np.ndarray:
        is_fixed = (tokens.kinds == WORD) | (tokens.kinds > view)
        fixed_cumsum = lengths_to_offsets(is_fixed)
        item_indices = tokens.owners[: len(hashes)]
        fixed_counts = fixed_cumsum[width:] - fixed_cumsum[:-width]
        lengths = np.diff(tokens.bounds)[item_indices]
        mask = np.minimum(lengths, rule.window) == width
        if gap != NO_GAP:
            positions = np.arange(len(hashes)) - tokens.bounds[item_indices]
            # One change loses at most a window's worth of tokens, so longer items still match without gaps.
            mask &= (lengths < rule.enough_tokens + rule.window) & (
                (positions == 0) | (positions == lengths - width)
            )
            fixed_counts -= is_fixed[gap : gap + len(hashes)]
        return np.flatnonzero(mask & (fixed_counts >= MIN_FIXED_TOKENS))

    def extract_windows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = Tokens.of(batch["text"].to_pylist())
        for width in range(rule.shortest_item, rule.window + 1):
            yield from tokens.windows(
                batch["key"],
                width,
                [NO_GAP, *range(width)],
                partial(select_windows, tokens, width),
            )

    unique_items = items.groupBy(sanitise_text().alias("text")).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    keyed_items = unique_items.select(
        struct("item_id", xxhash64("text").alias("text_hash")).alias("key"), "text"
    )
    return map_batches(
        keyed_items,
        extract_windows,
        f"key struct<item_id: long, text_hash: long>, {WINDOW_SCHEMA}",
    )


def _build_candidate_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the document windows that pass a bounded-size Bloom filter of the item window hashes."""
    gaps_by_width = (
        item_windows.groupBy(size("kinds")).agg(collect_set("gap")).collect()
    )
    bloom = docs.sparkSession.sparkContext.broadcast(
        BloomFilter.of(item_windows, "hash")
    )

    def extract_windows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = Tokens.of(batch["text"].to_pylist())
        for width, gaps in gaps_by_width:
            yield from tokens.windows(
                batch["key"],
                width,
                gaps,
                lambda _, __, hashes: bloom.value.positions(hashes),
            )

    keyed_docs = docs.select(row_key(docs).alias("key"), sanitise_text().alias("text"))
    return map_batches(
        keyed_docs,
        extract_windows,
        f"key struct<doc_id: long, text_hash: long>, {WINDOW_SCHEMA}",
    )


def _group_matches_by_alignment(matches: DataFrame, tolerance: int) -> DataFrame:
    """Group matching windows by the shift between document and item positions, within ``tolerance`` tokens."""
    aligned = matches.select(
        col("doc.key").alias("row_key"),
        col("item.key").alias("item"),
        "item.tokens",
        "item.position",
        "item.gap",
        "doc.start",
        "doc.end",
        (col("doc.position") - col("item.position")).alias("shift"),
        (col("doc.values") == col("item.values")).alias("verbatim"),
        arrays_zip(
            col("item.kinds").alias("kind"),
            col("item.values").alias("old"),
            col("doc.values").alias("new"),
        ).alias("pairs"),
    )
    shift_window = Window.partitionBy("row_key", "item").orderBy("shift")
    with_jumps = aligned.withColumn(
        "jump", col("shift") - lag("shift").over(shift_window) > tolerance
    )
    numbered = with_jumps.withColumn("occurrence", count_if("jump").over(shift_window))
    tokens = numbered.select("*", posexplode("pairs").alias("offset", "pair")).filter(
        col("offset") != col("gap")
    )

    def count_distinct_if(value: Column, condition: Column) -> Column:
        return size(collect_set(when(condition, value)))

    token_position = col("position") + col("offset")
    is_slot = col("pair.kind").between(NUMBER, NAME)
    n_slots = least(
        count_distinct_if(col("pair.old"), is_slot),
        count_distinct_if(col("pair.new"), is_slot),
    )
    return tokens.groupBy("row_key", "item", "occurrence", "tokens").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        count_distinct_if(token_position, lit(True)).alias("matched_tokens"),
        count_distinct_if(token_position, col("verbatim")).alias("verbatim_tokens"),
        coalesce(
            try_divide(n_slots, count_distinct_if(col("pair"), is_slot)), lit(1.0)
        ).alias("slot_consistency"),
    )
