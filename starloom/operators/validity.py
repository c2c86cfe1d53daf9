"""SCD Type 2 operators. Each version has an inclusive date range; a null end date marks the current version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    floor,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from starloom.functions.conditions import is_distinct_from
from starloom.operators.lookup import lookup
from starloom.operators.profiling import key_counts
from starloom.sources.scratch import materialise

SAME_DAY_SLICES = 512
PERIOD_DAYS = 64


def close_validity_ranges(
    df: DataFrame, key: str, start: str, end: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Set ``end`` to the day before the key's next version starts, ordering by ``start`` and ``tiebreakers``.

    A single window per key would sort a hot key in one task. A row superseded on the same day does not depend on
    the rest of the history, so those rows are resolved first, within salted partitions of each key and day. Only
    the last row of each partition enters the per-key window, whose size is then bounded by the number of dates.
    """
    salted_window = Window.partitionBy(key, start, "_slice").orderBy(*tiebreakers)
    has_next = lead(lit(True), default=False).over(salted_window)
    salted = df.withColumn("_slice", spark_partition_id() % SAME_DAY_SLICES)
    flagged = salted.withColumn("_settled_in", when(has_next, F.hash(start, "_slice")))

    history_window = Window.partitionBy(key, "_settled_in").orderBy(start, *tiebreakers)
    next_start = when(
        col("_settled_in").isNull(), lead(start).over(history_window)
    ).otherwise(col(start))
    return flagged.withColumn(end, date_sub(next_start, 1)).drop(
        "_slice", "_settled_in"
    )


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Return the versions with a null end date."""
    return df.filter(col(end).isNull())


def build_versions_from_snapshots(
    snapshots: DataFrame, key: str, date_col: str, tracked: Sequence[str]
) -> DataFrame:
    """Convert daily snapshots into versions, starting a new version whenever a ``tracked`` column changes.

    Expects one row per key and day, so window size is bounded by the number of dates.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    values = struct(*tracked)
    changes = snapshots.withColumn(
        "_changed", is_distinct_from(values, lag(values).over(window))
    ).filter("_changed")
    return changes.select(
        key,
        row_number().over(window).alias("version_no"),
        *tracked,
        col(date_col).alias("valid_from"),
        date_sub(lead(date_col).over(window), 1).alias("valid_to"),
    )


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    start: str,
    end: str,
) -> DataFrame:
    """Left join each event to the version of its key that was valid on ``date_col``.

    A key's validity ranges must not overlap. Each event is compared with at most ``PERIOD_DAYS`` versions: if
    any history is longer, dates are binned into periods and events join only to versions overlapping their period.
    """
    candidates = materialise(
        versions.filter(_range_contains(col(start), col(end), col(start)))
    )
    probe, join_keys = events, [key]
    if (
        not key_counts(candidates, join_keys)
        .filter(col("row_count") > PERIOD_DAYS)
        .isEmpty()
    ):
        probe = events.withColumn("_period", _period_index(col(date_col)))
        join_keys = [key, "_period"]
        overlaps_period = _range_contains(
            _period_index(col(start)), _period_index(col(end)), col("_period")
        )
        candidates = materialise(
            probe.select(join_keys)
            .distinct()
            .join(candidates, key)
            .filter(overlaps_period)
        )
    return lookup(
        probe,
        candidates,
        join_keys,
        where=_range_contains(col(start), col(end), col(date_col)),
    ).drop("_period")


def _period_index(day: Column) -> Column:
    return floor(unix_date(day) / PERIOD_DAYS)


def _range_contains(start: Column, end: Column, point: Column) -> Column:
    return (start <= point) & (end.isNull() | (point <= end))
