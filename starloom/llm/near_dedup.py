"""Near-duplicate detection with HyperMinHash.

1. Sketch each text and collapse texts with identical shingle sets into one node.
2. Split the registers into LSH bands. Nodes that match on a band share a bucket.
3. Within tiles of bounded size, filter nodes that share a bucket by estimated similarity, then verify them on
   their full shingle sets. Each tile emits only component merges, never the matching pairs.
4. Compute connected components from the merges.

Bucket sizes are not capped. Large buckets are first pruned of members that provably match no other, then given a
cheap pass that connects most near duplicates. The exhaustive pass compares only nodes that are still unconnected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    length,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh3_128_hexdigest

from starloom.llm.corpus import (
    broadcast_if_small,
    apply_dedup_results,
    row_key,
    sanitise_text,
)
from starloom.llm.hyperminhash import BUCKETS, REGISTER, SimilarityRule, build_sketch
from starloom.llm.tiles import (
    LARGE_BUCKET_THRESHOLD,
    exhaustive_tiles,
    assign_random_tiles,
    text_weight,
)
from starloom.llm.workers import batch_udf, map_batches
from starloom.operators.components import find_component_roots
from starloom.operators.latest import top_per_key
from starloom.operators.lookup import lookup
from starloom.operators.profiling import key_counts
from starloom.sources.scratch import materialise

_SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "set_digest": pa.string(), "registers": pa.binary()}
)


def find_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Cluster matching documents into connected components and return a deduplication result for each row.

    Null, empty and whitespace-only texts have no shingles and never match. Long texts are sketched and verified in
    full. A pair exactly at the threshold matches. Rows with the same id and text get the same result, and null ids
    sort last. Other columns are ignored, and an empty DataFrame returns no rows.

    Returns:
        ``doc_id``; ``n_shingles``; ``component_id``, the lowest id in the component; ``kept``, whether this row is
        that canonical document; and ``row_key``.
    """
    texts = docs.select(
        row_key(docs).alias("row_key"), sanitise_text().cast("binary").alias("text")
    )
    sketches = materialise(_build_sketches(texts, rule))
    sort_key = struct(isnull("row_key.doc_id"), "row_key")
    nodes = materialise(
        top_per_key(
            sketches.filter("n_shingles > 0"), ["set_digest"], [sort_key], 1, "rank"
        )
    )

    roots = _find_components(nodes, texts, rule)
    components = materialise(
        _with_component(nodes.select("node", "set_digest", "row_key"), roots)
    )
    canonical = components.groupBy("component").agg(
        F.min(sort_key)["row_key"].alias("keeper")
    )
    canonical_by_digest = lookup(
        components, canonical, "component", few_matches=True
    ).select("set_digest", "keeper")

    canonical_key = coalesce("keeper", "row_key")
    return lookup(sketches, canonical_by_digest, "set_digest", few_matches=True).select(
        "row_key.doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (col("row_key") == canonical_key).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep one document from each group of near duplicates, preserving all columns."""
    return apply_dedup_results(docs, find_near_duplicates(docs, rule))


def _sketch_column(rule: SimilarityRule) -> Column:
    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingle_sets = map(rule.shingles, batch.to_pylist())
        return pa.array(
            [
                (len(s), xxh3_128_hexdigest(s), build_sketch(s).tobytes())
                for s in shingle_sets
            ],
            _SKETCH_TYPE,
        )

    return batch_udf(
        sketch_batch, "n_shingles long, set_digest string, registers binary"
    )("text").alias("described")


def _build_sketches(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    sketches = texts.select(
        "row_key", text_weight(length("text")).alias("weight"), _sketch_column(rule)
    )
    return sketches.select(
        monotonically_increasing_id().alias("node"), "row_key", "weight", "described.*"
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> list[DataFrame]:
    """Return a ``node, root`` mapping for each pass. Later passes connect the roots found by earlier ones."""
    buckets = materialise(_find_shared_buckets(nodes, rule))
    candidates = _load_texts_and_sketches(
        _get_bucket_members(nodes.select("node", "row_key"), buckets), texts, rule
    )

    def find_roots(tile_assignments: DataFrame, members: DataFrame) -> DataFrame:
        tiles = tile_assignments.join(members, "node").groupBy("tile")
        return find_component_roots(
            tiles.applyInArrow(
                lambda tile: _find_component_links(tile, rule),
                "component long, joined long",
            )
        )

    large_buckets = buckets.filter(col("size") > LARGE_BUCKET_THRESHOLD)
    roots = []
    if not large_buckets.isEmpty():
        large_bucket_members = _get_bucket_members(candidates, large_buckets)
        large_buckets = _prune_unmatchable_members(
            large_buckets, large_bucket_members, rule
        )
        buckets = buckets.filter(col("size") <= LARGE_BUCKET_THRESHOLD).unionByName(
            large_buckets
        )
        roots.append(
            find_roots(assign_random_tiles(large_buckets), large_bucket_members)
        )
    return [
        *roots,
        find_roots(
            exhaustive_tiles(materialise(_with_component(buckets, roots))), candidates
        ),
    ]


def _get_bucket_members(nodes: DataFrame, buckets: DataFrame) -> DataFrame:
    return materialise(
        nodes.join(buckets.select("node").distinct(), "node", "left_semi")
    )


def _load_texts_and_sketches(
    nodes: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return the text and sketch of each given node. Recomputing these sketches avoids shuffling all the others."""
    node_texts = texts.join(broadcast_if_small(nodes), "row_key").dropDuplicates(
        ["node"]
    )
    sketches = node_texts.select("node", "text", _sketch_column(rule))
    return materialise(
        sketches.select("node", "described.n_shingles", "described.registers", "text")
    )


def _find_shared_buckets(nodes: DataFrame, rule: SimilarityRule) -> DataFrame:
    def compute_band_keys(registers: pa.Array) -> pa.Array:
        keys = rule.band_keys(_to_register_matrix(registers))
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    band_keys = batch_udf(compute_band_keys, "array<long>")("registers")
    keyed_nodes = materialise(nodes.select("node", "weight", band_keys.alias("keys")))
    bands = keyed_nodes.select("node", "weight", explode("keys").alias("bucket"))
    bucket_stats = bands.groupBy("bucket").agg(
        count("*").alias("size"),
        F.min("node").alias("first"),
        F.max("node").alias("last"),
    )
    return bands.join(
        broadcast_if_small(materialise(bucket_stats.filter("size > 1"))), "bucket"
    )


def _prune_unmatchable_members(
    large_buckets: DataFrame, members: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Drop members with too many exclusive shingles (found in no other member) to match anything in their bucket.

    This removes texts that share only boilerplate, at a cost linear in the number of texts.
    """

    def count_shingles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingle_sets = [
            rule.shingles(text).view(np.int64) for text in batch["text"].to_pylist()
        ]
        node_ids = np.repeat(batch["node"].to_numpy(), list(map(len, shingle_sets)))
        distinct, first_indices, counts = np.unique(
            np.concatenate(shingle_sets), return_index=True, return_counts=True
        )
        yield pa.record_batch(
            {"shingle": distinct, "node": node_ids[first_indices], "holders": counts}
        )

    shingles = map_batches(
        members.select("node", "text"),
        count_shingles,
        "shingle long, node long, holders long",
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.sum("holders").alias("holders")
    )
    exclusive_counts = key_counts(
        doc_frequencies.filter("holders = 1"), ["node"], "private"
    )
    node_stats = (
        members.select("node", "n_shingles")
        .join(exclusive_counts, "node", "left")
        .fillna(0)
    )
    member_stats = materialise(large_buckets.join(node_stats, "node"))
    minimums = member_stats.groupBy("bucket").agg(
        F.min("private").alias("fewest"), F.min("n_shingles").alias("smallest")
    )

    max_overlap = col("n_shingles") - col("private")
    min_union = col("n_shingles") + greatest("fewest", col("smallest") - max_overlap)
    candidates = member_stats.join(materialise(minimums), "bucket")
    return candidates.filter(100 * max_overlap >= rule.min_percent * min_union).select(
        large_buckets.columns
    )


def _with_component(rows: DataFrame, roots_by_pass: list[DataFrame]) -> DataFrame:
    """Add the ``component`` of each ``node`` by applying each pass's root mapping in order."""
    rows = rows.withColumn("component", col("node"))
    for roots in roots_by_pass:
        joined = lookup(
            rows, roots.toDF("component", "root"), "component", few_matches=True
        )
        rows = joined.withColumn("component", coalesce("root", "component")).drop(
            "root"
        )
    return rows


def _find_component_links(tile: pa.Table, rule: SimilarityRule) -> pa.Table:
    """Map each component to the lowest component id it connects to within the tile, omitting unchanged ones."""
    sketches = _to_register_matrix(tile["registers"])
    sizes = tile["n_shingles"].to_numpy()
    bands = rule.band_keys(sketches)
    get_shingles = cache(lambda row: rule.shingles(tile["text"][row].as_py()))
    initial_labels = tile["component"].to_numpy()
    labels = initial_labels.copy()
    is_pending = tile["right"].to_numpy().copy()
    for row in np.flatnonzero(tile["left"].to_numpy()).tolist():
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[row]))
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        if len(candidates):
            candidates = candidates[
                rule.may_link(
                    sketches[row], sizes[row], sketches[candidates], sizes[candidates]
                )
            ]
        if len(candidates):
            matches = candidates[
                rule.links(
                    get_shingles(row),
                    [get_shingles(other) for other in candidates.tolist()],
                )
            ]
            labels_to_merge = labels[np.append(matches, row)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    changed = labels != initial_labels
    return pa.table({"component": initial_labels[changed], "joined": labels[changed]})


def _to_register_matrix(registers: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(registers.to_pylist()), REGISTER).reshape(-1, BUCKETS)
