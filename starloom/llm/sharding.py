"""Shard assignment by weighted hashing over a region/rack/shard hierarchy, using only built-in Spark functions.

At each level, every child of the current node is scored as ``ln(u) / weight``, where ``u`` is a hash of the row's
key and the child's name, and the highest-scoring child is selected (CRUSH straw buckets, Weil et al., SC 2006).
Selection probability is proportional to weight, and scores are independent of each other. When weights change,
rows therefore move only out of subtrees that lost weight and into subtrees that gained it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    xxhash64,
)

from starloom.functions.literals import array_literal
from starloom.llm.corpus import broadcast_if_small
from starloom.sources.scratch import materialise

# Rows are numbered in 2 ** SLICE_BITS slices per shard so that no task sorts a whole shard.
# This value does not affect the resulting slots.
SLICE_BITS = 12


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. The weight of a rack or region is the sum of its shards' weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0

    @property
    def path(self) -> tuple[str, str, str]:
        """The names of the nodes from the root down to this shard."""
        return self.region, self.rack, str(self.number)


@dataclass(frozen=True)
class ShardTree:
    """The shard topology. A shard with weight 0 is drained and receives no rows."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must be distinct")
        if any(shard.weight < 0 for shard in self.shards) or not any(
            shard.weight for shard in self.shards
        ):
            raise ValueError(
                "weights must not be negative, and at least one must be positive"
            )

    @classmethod
    def regular(cls, regions: int, racks: int, shards: int) -> ShardTree:
        """Build a uniformly weighted tree with the given number of regions, racks per region and shards per rack."""
        locations = [
            (region, rack)
            for region in range(regions)
            for rack in range(racks)
            for _ in range(shards)
        ]
        return cls(
            tuple(
                Shard(n, f"region-{region}", f"rack-{rack}")
                for n, (region, rack) in enumerate(locations)
            )
        )

    def grown(self, weight: float = 1.0) -> ShardTree:
        """Return a tree with one extra shard in its own region, so that rows move only to the new shard.

        Adding a shard to an existing rack would also increase the rack and region weights, moving some rows from
        other regions to the existing shards there.
        """
        number = max(shard.number for shard in self.shards) + 1
        return ShardTree(
            (*self.shards, Shard(number, f"annex-{number}", "rack-0", weight))
        )

    def shard_of(self, key: Column | str) -> Column:
        """Return the shard number for a key. Equal keys map to the same shard, and null is a valid key."""
        active_shards = [shard for shard in self.shards if shard.weight]
        parents, selected = {(): 0}, lit(0)
        for depth in (1, 2, 3):
            weights: dict[tuple[str, ...], float] = {}
            for shard in active_shards:
                weights[shard.path[:depth]] = (
                    weights.get(shard.path[:depth], 0.0) + shard.weight
                )
            children: list[list[dict]] = [[] for _ in parents]
            for index, (path, weight) in enumerate(weights.items()):
                children[parents[path[:-1]]].append(
                    {"name": "/".join(path), "weight": weight, "index": index}
                )
            level = array_literal(
                children, "array<struct<name: string, weight: double, index: int>>"
            )
            parents, selected = {
                path: index for index, path in enumerate(weights)
            }, _select_child(key, level[selected])
        return array_literal([shard.number for shard in active_shards], "int")[selected]


def assign_shards(
    df: DataFrame,
    tree: ShardTree,
    key: str = "doc_id",
    id_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``shard``, derived from ``key``, and ``slot``, a contiguous zero-based row number within each shard.

    Slots are ordered by a hash of ``id_cols``, so reading a shard in slot order gives shuffled training data, and
    numbering is spread across many tasks even when the key is skewed. Rows with equal ``id_cols`` values,
    including nulls, get adjacent slots ordered by content hash. Existing ``shard`` and ``slot`` columns are
    replaced. All other columns pass through unchanged, so texts may be null, empty or of any length. Empty input
    returns no rows.
    """
    payload = df.drop("shard", "slot")
    sharded = payload.select(
        struct("*").alias("row"),
        tree.shard_of(key).alias("shard"),
        xxhash64(*id_cols).alias("order"),
    ).withColumn("slice", shiftright("order", 64 - SLICE_BITS))

    slice_counts = sharded.groupBy("shard", "slice").count()
    first_slot = F.sum("count").over(
        Window.partitionBy("shard").orderBy("slice")
    ) - col("count")
    offsets = broadcast_if_small(
        materialise(
            slice_counts.select("shard", "slice", first_slot.alias("first_slot"))
        )
    )

    row_num = row_number().over(
        Window.partitionBy("shard", "slice").orderBy("order", xxhash64(to_json("row")))
    )
    numbered = sharded.join(offsets, ["shard", "slice"]).withColumn(
        "slot", col("first_slot") + row_num - 1
    )
    return numbered.select("row.*", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write rows to a new directory as ``shard=N/*.parquet``. Within a shard, file name order matches slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _select_child(key: Column | str, children: Column) -> Column:
    def score_child(child: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(child["name"], key), 11) + 1) / float(
            2**53
        )
        return struct(
            (log(uniform) / child["weight"]).alias("draw"),
            child["index"].alias("index"),
        )

    return array_max(transform(children, score_child))["index"]
