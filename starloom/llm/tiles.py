"""Partitioning of LSH bucket members into tiles: bounded-size groups that are each compared in a single task.

``buckets`` has one row per ``bucket`` and member ``node``, with the member's ``weight`` and the bucket's ``size``
and ``first`` and ``last`` node. Each output row holds a ``tile``, a ``node``, the node's current connected
``component``, and flags that assign it to the tile's ``left`` side, ``right`` side or both. Every node on the
left is compared with every node on the right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from starloom.operators.lookup import lookup
from starloom.sources.scratch import materialise

# A tile holds one or two blocks of roughly this weight. A text's weight is its byte size plus a fixed sketch overhead.
BLOCK_WEIGHT = 1 << 20
SKETCH_WEIGHT = 1 << 12
# Buckets with more members than this are pruned before the exhaustive search.
LARGE_BUCKET_THRESHOLD = 64


def text_weight(text_bytes: Column) -> Column:
    """Return a text's weight, capped at ``BLOCK_WEIGHT`` so that a very long text counts as one full block."""
    return least(text_bytes.cast("long") + SKETCH_WEIGHT, lit(BLOCK_WEIGHT)).cast("int")


def assign_random_tiles(large_buckets: DataFrame) -> DataFrame:
    """Assign each node to two random blocks of its LSH neighbours.

    The two partitionings overlap, so a large cluster of near-duplicates becomes almost fully connected at a cost
    that is linear in its size.
    """
    anchors = large_buckets.groupBy("node", "weight").agg(
        array(F.min("first"), F.max("last")).alias("anchors")
    )
    members = anchors.select(
        "node", "weight", posexplode("anchors").alias("cut", "anchor")
    )
    members = materialise(
        members.select("node", "weight", xxhash64("cut", "anchor").alias("home"))
    )
    block_counts = materialise(
        members.groupBy("home").agg(_block_count(F.sum("weight")).alias("blocks"))
    )
    return lookup(members, block_counts, "home", few_matches=True).select(
        array("home", pmod(xxhash64("home", "node"), "blocks")).alias("tile"),
        "node",
        col("node").alias("component"),
        lit(True).alias("left"),
        lit(True).alias("right"),
    )


def exhaustive_tiles(buckets: DataFrame) -> DataFrame:
    """Build tiles covering every pair of nodes that share a bucket but are not yet in the same ``component``.

    Buckets are grouped by their minimum component id, so a cluster is searched once rather than once per band.
    If the largest component in a group exceeds one block by weight, it becomes the group's ``core``. The other
    nodes are compared with each other and with the core, but comparisons within the core are skipped.
    """
    id_ranges = buckets.groupBy("bucket").agg(
        F.min("component").alias("home"), F.max("component").alias("other")
    )
    unresolved = materialise(id_ranges.filter(col("home") != col("other")))
    members = materialise(
        buckets.join(unresolved, "bucket")
        .select("home", "node", "component", "weight")
        .distinct()
    )

    component_weights = members.groupBy("home", "component").agg(
        F.sum("weight").alias("weight")
    )
    core = F.max(when(col("weight") > BLOCK_WEIGHT, struct("weight", "component")))
    core_weight = coalesce(core["weight"], lit(0))
    layouts = component_weights.groupBy("home").agg(
        core["component"].alias("core"),
        _block_count(core_weight).alias("core_blocks"),
        _block_count(F.sum("weight") - core_weight).alias("loose_blocks"),
    )

    in_core = col("component") == col("core")
    non_core_blocks = col("loose_blocks")
    salt = xxhash64("node")
    block = when(in_core, non_core_blocks + pmod(salt, "core_blocks")).otherwise(
        pmod(salt, non_core_blocks)
    )
    num_partners = when(in_core, non_core_blocks).otherwise(
        non_core_blocks + col("core_blocks")
    )
    assignments = lookup(
        members, materialise(layouts), "home", few_matches=True
    ).withColumn("block", block)
    return assignments.withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    ).select(
        array("home", least("block", "partner"), greatest("block", "partner")).alias(
            "tile"
        ),
        "node",
        "component",
        (col("block") <= col("partner")).alias("left"),
        (col("block") >= col("partner")).alias("right"),
    )


def _block_count(weight: Column) -> Column:
    return ceil(weight / BLOCK_WEIGHT)
