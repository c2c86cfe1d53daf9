"""Left joins that handle key skew on either side."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import IntegralType

from starloom.functions.conditions import all_of, any_of
from starloom.operators.packing import PackedNumbers, pack_numbers
from starloom.sources.scratch import materialise, materialise_all

# A key is hot if it exceeds this share of the rows, so there are at most 1 / HOT_KEY_SHARE hot keys.
HOT_KEY_SHARE = 0.01
SKEW_SAMPLE_FRACTION = 0.01
# Fraction of rows sampled to rank keys by frequency for a partial broadcast.
RANKING_SAMPLE_FRACTION = 0.05
# Approximate ratio of in-memory size to Parquet file size. Spark's broadcast threshold applies to the file size.
MEMORY_PER_STORED_BYTE = 10
# Maximum hash table size per task in a shuffled hash join, since the hash table cannot spill.
HASH_TABLE_BYTES = 64 << 20


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    *,
    where: Column | None = None,
    few_matches: bool = False,
    probe: DataFrame | None = None,
    hot: Sequence[tuple] | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Return the result of ``rows.join(table, on, "left")``, avoiding straggler tasks on hot or null keys.

    A table within Spark's broadcast threshold is joined directly. Otherwise both sides are sampled for hot
    keys, whose rows are salted across all shuffle partitions while matching rows on the other side are
    replicated. Sampling only controls salting and does not affect the result. Adaptive query execution (AQE)
    is not enough, since it splits neither the right side of a left join nor a join whose input is an aggregate.
    If no skew is detected, no salt is added, so consecutive lookups on the same key share a shuffle.

    Args:
        where: an additional join condition. It is evaluated for every key match, so it implies ``few_matches``.
        few_matches: skip skew detection on ``table`` because it is known to have few rows per key.
        probe: a cheaper DataFrame to sample, with the same keys as ``rows``, such as its input before other joins.
        hot: precomputed hot keys of ``rows``, to skip skew detection on that side.
        spread_by: an integer column, such as a ``stable_row_id``, used to salt rows with a hot key.
            Defaults to the input partition ID, which blocks pushdown of later filters.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(table):
        return _left_join(rows, table, keys, where)

    table_hot_keys = (
        [] if few_matches or where is not None else find_hot_keys(table, keys)
    )
    if hot is None:
        groups = _find_hot_groups(rows if probe is None else probe, [keys])
        # One of the groups is the grand total. Any other is a hot key, which may be null.
        if len(groups) <= 1 and not table_hot_keys:
            return _left_join(rows, table, keys, where)
        hot = [key for key in groups if None not in key]
    hot_in_rows = _matches_any_key(keys, hot)
    hot_in_table = _matches_any_key(keys, table_hot_keys)
    has_null_key = any_of(col(key).isNull() for key in keys)

    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    all_salts = sequence(lit(0), lit(num_salts - 1))
    no_salt = array(lit(0))
    row_salt = array(pmod(spread_by or spark_partition_id(), lit(num_salts)))
    table_salt = array(spark_partition_id() % num_salts)
    row_salts = (
        when(hot_in_table, all_salts)
        .when(hot_in_rows | has_null_key, row_salt)
        .otherwise(no_salt)
    )
    table_salts = (
        when(hot_in_table, table_salt).when(hot_in_rows, all_salts).otherwise(no_salt)
    )

    salted_table = table.withColumn("_salt", explode(table_salts)).withColumn(
        "_matched", lit(True)
    )
    joined = _left_join(
        rows.withColumn("_salt", explode(row_salts)),
        salted_table,
        [*keys, "_salt"],
        where,
    )
    # A key that is hot in the table always matches under some salt, so its unmatched replicas can be dropped.
    return joined.filter(col("_matched") | ~hot_in_table).drop("_salt", "_matched")


def lookup_each(
    rows: DataFrame,
    tables: Mapping[str, DataFrame | PackedNumbers],
    *,
    few_matches: bool = False,
    spread_by: str | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Left join ``rows`` to one lookup table per key column, as in a fact-to-dimension join.

    A single pass finds the hot keys for all tables that are too large to broadcast. If ``rows`` is read from
    storage, later filters on its columns are pushed down to the scan. To preserve pushdown when ``rows`` has
    already been joined, set ``spread_by`` to a column holding the ``stable_row_id`` from its source table.
    To skip the pass, provide a materialised ``sample`` of the keys, taken at ``RANKING_SAMPLE_FRACTION``.
    """
    shuffle_keys = _non_broadcastable_keys(tables)
    hot_keys = (
        find_hot_keys_by_column(rows, shuffle_keys)
        if sample is None
        else find_hot_keys_by_column(
            sample, shuffle_keys, SKEW_SAMPLE_FRACTION / RANKING_SAMPLE_FRACTION
        )
    )
    joined = rows.withColumn(
        "_position", col(spread_by) if spread_by else stable_row_id(rows)
    )
    for key, table in tables.items():
        if isinstance(table, PackedNumbers):
            joined = table.attach(joined)
        else:
            joined = lookup(
                joined,
                table,
                key,
                few_matches=few_matches,
                hot=hot_keys.get(key),
                spread_by="_position",
            )
    return joined.drop("_position")


def lookup_with_partial_broadcast(
    rows: DataFrame,
    tables: Mapping[str, DataFrame | PackedNumbers],
    key: str,
    *,
    few_matches: bool = False,
) -> DataFrame:
    """Run ``lookup_each``, using a broadcast join for the most frequent ``key`` values to avoid shuffling their rows.

    One materialised sample of the keys is used both to rank those values and to detect hot keys.
    """
    join_tables = partial(lookup_each, few_matches=few_matches)
    shuffle_keys = _non_broadcastable_keys(tables)
    if key not in shuffle_keys:
        return join_tables(rows, tables)
    sample = materialise(
        rows.select(shuffle_keys).sample(fraction=RANKING_SAMPLE_FRACTION, seed=0)
    )
    broadcast_subset = select_broadcast_subset(tables[key], sample, key)
    if broadcast_subset is None:
        return join_tables(rows, tables, sample=sample)
    rows_with_id = rows.withColumn("_row", stable_row_id(rows))

    def lookup_subset(join_type: str, table: DataFrame) -> DataFrame:
        subset, subset_sample = (
            df.join(broadcast_subset.select(key), key, join_type)
            for df in (rows_with_id, sample)
        )
        return join_tables(
            subset, {**tables, key: table}, spread_by="_row", sample=subset_sample
        )

    return (
        lookup_subset("left_semi", broadcast_subset)
        .unionByName(lookup_subset("left_anti", tables[key]))
        .drop("_row")
    )


def build_compact_lookup(
    table: DataFrame, key: str, number: str
) -> DataFrame | PackedNumbers:
    """Prepare a stored table of integer IDs and row numbers for ``lookup_each``.

    The table is packed only if it is too large to broadcast and the packed form is small enough.
    """
    if is_broadcastable(table):
        return table
    return (
        pack_numbers(
            table, key, number, MEMORY_PER_STORED_BYTE * _broadcast_threshold(table)
        )
        or table
    )


def select_broadcast_subset(
    table: DataFrame, sample: DataFrame, key: str
) -> DataFrame | None:
    """Select a broadcastable subset of a large stored table, covering the most frequent keys in ``sample``.

    The subset includes every table row for the selected keys. Returns ``None`` if it cannot be broadcast.
    """
    # Leave headroom, because a sparse subset compresses less well than the full table.
    max_keys = (
        table.count()
        * _broadcast_threshold(table)
        // (2 * max(estimated_bytes(table), 1))
    )
    if max_keys < 1:
        return None
    key_frequencies = sample.select(key).dropna().groupBy(key).count()
    top_keys = materialise(
        key_frequencies.orderBy(desc("count"), key).limit(max_keys).select(key)
    )
    subset = materialise(
        table.join(top_keys, key, "left_semi")
        .hint("rebalance")
        .sortWithinPartitions(key)
    )
    return subset if is_broadcastable(subset) else None


def prefer_hash_join(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hint a shuffled hash join on a stored lookup table to avoid sorting the much larger side.

    The table is returned unchanged if its ``columns`` can be broadcast, or if a task's hash table might be too
    large. The estimate allows for AQE coalescing the shuffle partitions down to one per core.
    """
    spark = table.sparkSession
    projected = table.select(*columns)
    num_tasks = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    fits_in_memory = (
        MEMORY_PER_STORED_BYTE * estimated_bytes(projected)
        <= num_tasks * HASH_TABLE_BYTES
    )
    return (
        table.hint("shuffle_hash")
        if fits_in_memory and not is_broadcastable(projected)
        else table
    )


def stable_row_id(rows: DataFrame) -> Column:
    """Return an integer column that can separate exact duplicates and is stable across task retries.

    For a stored Parquet table this is the row index within the file, which, unlike a random number, allows
    predicate pushdown. Otherwise it falls back to the input partition ID.
    """
    try:
        return rows.metadataColumn("_metadata")["row_index"]
    except AnalysisException:
        return spark_partition_id()


def flag_matching_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    flag_column: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Flag whether each row's key is in ``keys_df``, which must be deduplicated. Null keys never match."""
    joined = lookup(
        rows,
        keys_df.withColumn(flag_column, lit(True)),
        keys_df.columns,
        few_matches=True,
        probe=probe,
    )
    return joined.select(*rows.columns, col(flag_column).isNotNull().alias(flag_column))


def flag_orphan_keys(
    rows: DataFrame, parents: Mapping[str, DataFrame], *, numbered: bool = False
) -> DataFrame:
    """Add a ``<key>_dangles`` flag for each foreign key, true if it is null or missing from its parent table.

    ``parents`` maps each key column to a single-column DataFrame of valid values. Only distinct keys are
    compared with the parent. There are usually no orphan keys, or few enough to broadcast, so the rows
    themselves are not shuffled regardless of the parent's size.

    Set ``numbered`` if the parents are likely to hold consecutive integers, such as surrogate keys. A parent with
    no gaps needs only a range check, which avoids scanning ``rows`` for its distinct keys.
    """
    ranges = {
        key: _contiguous_key_range(rows, parent, key) if numbered else None
        for key, parent in parents.items()
    }
    orphan_queries = {
        key: _absent_values(rows, parent, key)
        for key, parent in parents.items()
        if not ranges[key]
    }
    orphan_keys = (
        dict(zip(orphan_queries, materialise_all(*orphan_queries.values())))
        if orphan_queries
        else {}
    )
    flagged = rows
    for key in parents:
        flag_column = f"{key}_dangles"
        if ranges[key]:
            flagged = flagged.withColumn(
                flag_column, col(key).isNull() | ~col(key).between(*ranges[key])
            )
        elif orphan_keys[key].isEmpty():
            flagged = flagged.withColumn(flag_column, col(key).isNull())
        else:
            flagged = flag_matching_keys(
                flagged, orphan_keys[key], flag_column, probe=rows
            )
            flagged = flagged.withColumn(
                flag_column, col(flag_column) | col(key).isNull()
            )
    return flagged


def is_broadcastable(table: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(table) <= _broadcast_threshold(table)


def estimated_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate for a table. For a stored table this is the size of its files."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[tuple]:
    """Return the non-null keys that account for more than ``HOT_KEY_SHARE`` of a sample of the rows."""
    return [key for key in _find_hot_groups(rows, [keys]) if None not in key]


def find_hot_keys_by_column(
    rows: DataFrame, columns: Sequence[str], fraction: float = SKEW_SAMPLE_FRACTION
) -> dict[str, list[tuple]]:
    """Find each column's hot keys independently, in a single pass that samples ``fraction`` of the rows."""
    groups = (
        _find_hot_groups(rows, [[name] for name in columns], fraction)
        if columns
        else []
    )
    return {
        name: [(group[i],) for group in groups if group[i] is not None]
        for i, name in enumerate(columns)
    }


def _non_broadcastable_keys(
    tables: Mapping[str, DataFrame | PackedNumbers],
) -> list[str]:
    return [
        key
        for key, table in tables.items()
        if isinstance(table, DataFrame) and not is_broadcastable(table)
    ]


def _contiguous_key_range(
    rows: DataFrame, parent: DataFrame, key: str
) -> tuple[int, int] | None:
    """Return the parent's ``(min, max)`` key if its keys form a gapless integer range, otherwise ``None``."""
    parent_keys = parent.toDF(key)
    if not all(
        isinstance(df.schema[key].dataType, IntegralType) for df in (rows, parent_keys)
    ):
        return None
    min_key, max_key, count = (
        parent_keys.distinct().agg(F.min(key), F.max(key), F.count(key)).first()
    )
    return (min_key, max_key) if count and count == max_key - min_key + 1 else None


def _absent_values(rows: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys that are missing from ``parent``.

    Uses a single aggregation, because Spark may push an anti-join below a ``distinct`` and shuffle every row.
    """
    child_keys = rows.select(key).dropna().withColumn("_listed", lit(False))
    all_keys = child_keys.union(parent.toDF(key).withColumn("_listed", lit(True)))
    return (
        all_keys.groupBy(key)
        .agg(F.max("_listed").alias("_listed"))
        .filter("NOT _listed")
        .select(key)
    )


def _broadcast_threshold(table: DataFrame) -> int:
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _find_hot_groups(
    rows: DataFrame,
    grouping_sets: Sequence[Sequence[str]],
    fraction: float = SKEW_SAMPLE_FRACTION,
) -> list[tuple]:
    """Return the hot groups of each grouping set, with nulls in the columns of the other sets."""
    columns = [name for grouping_set in grouping_sets for name in grouping_set]
    sampled = rows.select(*columns).sample(fraction=fraction, seed=0)
    group_counts = sampled.groupingSets([*grouping_sets, []], *columns).agg(
        F.count("*").alias("_rows")
    )
    # The grand total comes first, followed by the most frequent keys.
    top_groups = group_counts.orderBy(desc("_rows")).take(
        int(len(grouping_sets) / HOT_KEY_SHARE) + 1
    )
    return [
        tuple(key)
        for *key, count in top_groups
        if count > max(1, HOT_KEY_SHARE * top_groups[0]["_rows"])
    ]


def _left_join(
    rows: DataFrame, table: DataFrame, keys: list[str], where: Column | None
) -> DataFrame:
    if where is None:
        return rows.join(table, keys, "left")
    key_aliases = {key: f"_table_{key}" for key in keys}
    keys_match = all_of(col(key) == col(alias) for key, alias in key_aliases.items())
    return rows.join(
        table.withColumnsRenamed(key_aliases), keys_match & where, "left"
    ).drop(*key_aliases.values())


def _matches_any_key(keys: Sequence[str], key_values: Sequence[tuple]) -> Column:
    return any_of(
        all_of(col(key).eqNullSafe(value) for key, value in zip(keys, values))
        for values in key_values
    )
