"""Compact, broadcastable encoding of an ID-to-row-number mapping that is otherwise too large to broadcast.

Rows are numbered in ID order, so a block of adjacent IDs has consecutive row numbers. Each block therefore stores
only its first row number, plus one byte per row for the ID's slot (its offset within the block).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    broadcast,
    col,
    collect_list,
    explode_outer,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from starloom.sources.scratch import materialise

SLOT_BITS = 7
# Memory overhead per block, in addition to one byte per row.
BLOCK_BYTES = 80
# Each lookup scans one block, so a regular join is better for tables with heavily duplicated IDs.
MAX_BLOCK_ROWS = 4096


@dataclass(frozen=True)
class PackedNumbers:
    """A packed mapping from each value of the integer column ``key`` to all of its ``number`` values."""

    blocks: DataFrame
    key: str
    number: str

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join ``df`` to the packed table, broadcasting the blocks to avoid a shuffle."""
        slots = col("_slots")
        slot = _slot_index(self.key)
        match_count = size(slots) - size(array_remove(slots, slot))
        first_number = col("_first") + array_position(slots, slot) - 1
        numbers = when(
            match_count > 0, sequence(first_number, first_number + match_count - 1)
        )
        joined = df.withColumn("_block", _block_index(self.key)).join(
            broadcast(self.blocks), "_block", "left"
        )
        return joined.select(*df.columns, explode_outer(numbers).alias(self.number))


def pack_numbers(
    table: DataFrame, key: str, number: str, max_bytes: int
) -> PackedNumbers | None:
    """Pack two integer columns of a stored table into at most ``max_bytes`` of memory.

    Returns ``None`` if they do not fit, as with sparse IDs, or if a block's numbers are not consecutive in ID order.
    """
    if max_bytes <= 0:
        return None
    blocks = table.filter(col(key).isNotNull()).groupBy(
        _block_index(key).alias("_block")
    )
    total_bytes, largest_block_rows = (
        blocks.count().agg(F.sum(col("count") + BLOCK_BYTES), F.max("count")).first()
    )
    if (
        total_bytes is None
        or total_bytes > max_bytes
        or largest_block_rows > MAX_BLOCK_ROWS
    ):
        return None

    entries = sort_array(
        collect_list(
            struct(_slot_index(key).alias("slot"), col(number).alias("number"))
        )
    )
    slots = col("entries.slot")
    numbers = col("entries.number")
    first_number = when(
        numbers == sequence(numbers[0], numbers[0] + size(numbers) - 1), numbers[0]
    )
    block_entries = blocks.agg(entries.alias("entries"))
    packed = materialise(
        block_entries.select(
            "_block", first_number.alias("_first"), slots.alias("_slots")
        )
    )
    return (
        PackedNumbers(packed, key, number)
        if packed.filter(col("_first").isNull()).isEmpty()
        else None
    )


def _block_index(key: str) -> Column:
    return shiftright(key, SLOT_BITS)


def _slot_index(key: str) -> Column:
    return col(key).bitwiseAND((1 << SLOT_BITS) - 1).cast("tinyint")
