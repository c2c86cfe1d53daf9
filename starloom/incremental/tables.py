"""Partitioned table layouts that keep the cost of an update roughly proportional to the rows it affects."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from starloom.functions.dates import month_start
from starloom.operators.frames import union_all
from starloom.operators.lookup import (
    estimated_bytes,
    flag_matching_keys,
    is_broadcastable,
)
from starloom.session import with_settings
from starloom.sources.stores import ParquetStore

MIN_BUCKETS = 16
# The bucket count is quadrupled when the average bucket exceeds this size.
BUCKET_BYTES = 128 << 20
MONTH_SLICES = 4
TASKS_PER_SPLIT = 6
# With one file open at a time, Spark's writer sorts each task's rows by month, even if they are already clustered.
# Concurrent writers stream the rows instead, and sort only the remainder once a task reaches this many months.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

ORDER_MONTH = "order_month"
# Timestamp of the delivery that a stored row came from; null for rows from the full export.
DELIVERED_AT = "delivered_at"

_BUCKET_PREFIX = "bucket_of_"
_RUN = "run"


@dataclass(frozen=True)
class BucketedTable:
    """A stored table that is hash-partitioned by ``key``. A table with another layout is converted on first use.

    The bucket count is encoded in the partition column name, so it always matches the stored layout.
    """

    store: ParquetStore
    layer: str
    name: str
    key: str

    def create(self, rows: DataFrame) -> None:
        """Create or replace the table with the given rows."""
        self.store.replace(
            self.layer, self.name, *self._divided(rows, self._buckets_for(rows))
        )

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """Return the bucket ids for the given keys, first rebucketing the table if it has too few buckets."""
        stored = self.store.read(self.layer, self.name)
        if self._bucket_count() < (required_buckets := self._buckets_for(stored)):
            unbucketed = stored.drop(_BUCKET_PREFIX + str(self._bucket_count()))
            stamp = self.store.manifest(self.layer, self.name).stamp
            self.store.rewrite(
                self.layer,
                self.name,
                *self._divided(unbucketed, required_buckets),
                stamp=stamp,
            )
        return [
            bucket
            for (bucket,) in keys.select(self._bucket(self._bucket_count()))
            .distinct()
            .collect()
        ]

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read the given buckets, or the whole table by default."""
        rows = self.store.read(self.layer, self.name)
        bucket_column = _BUCKET_PREFIX + str(self._bucket_count())
        return (
            rows if buckets is None else rows.filter(col(bucket_column).isin(buckets))
        ).drop(bucket_column)

    def rewrite(
        self, buckets: Sequence[int], rows: DataFrame, stamp: int | None = None
    ) -> None:
        """Overwrite the given buckets with ``rows``."""
        self.store.rewrite(
            self.layer,
            self.name,
            *self._divided(rows, self._bucket_count()),
            buckets,
            stamp,
        )

    def upsert(self, changes: DataFrame, stamp: int | None = None) -> None:
        """Replace all rows for each non-null key in the materialised ``changes``, creating the table if needed.

        For a small change to a large table, the unchanged rows are not shuffled because they are already bucketed.
        """
        if not self.store.exists(self.layer, self.name):
            self.create(changes.limit(0))
        if buckets := self.buckets_of(changes):
            stored = self.read(buckets)
            keys = changes.select(self.key)
            unchanged = stored.join(keys, self.key, "left_anti")
            if is_broadcastable(keys) and not is_broadcastable(stored):
                bucketed, bucket_column = self._divided(changes, self._bucket_count())
                rows = bucketed.unionByName(
                    unchanged.withColumn(
                        bucket_column, self._bucket(self._bucket_count())
                    )
                )
                self.store.rewrite(
                    self.layer, self.name, rows, bucket_column, buckets, stamp
                )
            else:
                self.rewrite(buckets, changes.unionByName(unchanged), stamp)

    def _bucket_count(self) -> int:
        names = (
            column["name"]
            for column in self.store.manifest(self.layer, self.name).schema["fields"]
        )
        return next(
            (
                int(name.removeprefix(_BUCKET_PREFIX))
                for name in names
                if name.startswith(_BUCKET_PREFIX)
            ),
            0,
        )

    def _buckets_for(self, rows: DataFrame) -> int:
        num_buckets = MIN_BUCKETS
        size_bytes = estimated_bytes(rows)
        while num_buckets * BUCKET_BYTES < size_bytes:
            num_buckets *= 4
        return num_buckets

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(self.key), lit(buckets))

    def _divided(self, rows: DataFrame, buckets: int) -> tuple[DataFrame, str]:
        bucket_column = _BUCKET_PREFIX + str(buckets)
        return (
            rows.withColumn(bucket_column, self._bucket(buckets)).hint(
                "rebalance", bucket_column
            ),
            bucket_column,
        )


@dataclass(frozen=True)
class Amendment:
    """An update that affects only stored lines in ``months`` and preserves their order numbers and delivery times."""

    months: Sequence[date | None]
    apply: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MonthlyTable:
    """Stored sales lines, partitioned by the month of ``day``, with an index from each ``order`` to its partitions.

    The index has one entry per order, month and delivery. Each change writes its entries as a new run, then commits
    by stamping the table with the run number. A run newer than the table's stamp was interrupted and is ignored.
    """

    store: ParquetStore
    layer: str
    name: str
    order: str
    day: str

    def create(self, lines: DataFrame) -> None:
        """Create or replace the table with the given lines."""
        self.store.replace(self.layer, self.name, self._gathered(lines), ORDER_MONTH)

    def index(self) -> DataFrame:
        """Return the order index. A table written by a full refresh is first partitioned by month and indexed."""
        if ORDER_MONTH not in self.read().columns:
            self.store.rewrite(
                self.layer, self.name, self._sorted_in_place(self.read()), ORDER_MONTH
            )
        if self._last_run() is None:
            entries = self._entries(self.read()).withColumn(_RUN, lit(0).cast("long"))
            self.store.replace(self.layer, self._index_name, entries, _RUN)
            self.store.stamp(self.layer, self.name, 0)
        return (
            self.store.read(self.layer, self._index_name)
            .filter(col(_RUN) <= self._last_run())
            .drop(_RUN)
        )

    def read(self, months: Sequence[date | None] | None = None) -> DataFrame:
        """Read the given monthly partitions, or the whole table by default."""
        lines = self.store.read(self.layer, self.name)
        month = col(ORDER_MONTH)
        if months is None:
            return lines
        return lines.filter(
            month.isin([day for day in months if day])
            | (month.isNull() & lit(None in months))
        )

    def rewrite(self, months: Sequence[date | None], lines: DataFrame) -> None:
        """Overwrite the given monthly partitions. ``lines`` must have the same orders and delivery times."""
        self._write(months, lines, self._last_run())

    def replace_orders(
        self, entries: DataFrame, lines: DataFrame, amendment: Amendment | None = None
    ) -> None:
        """Upsert ``lines``, replacing the orders listed in the index ``entries``. Both inputs must be materialised.

        An ``amendment`` to the other lines is applied in the same write. Months affected only by the amendment skip
        the order lookup, so their lines are not shuffled regardless of the number of orders.
        """
        run_no = self._last_run() + 1
        self.store.replace_partition(
            self.layer,
            self._index_name,
            self._entries(self._dated(lines)),
            _RUN,
            run_no,
        )
        new_entries = self.store.read(self.layer, self._index_name).filter(
            col(_RUN) == run_no
        )
        months = collect_order_months(
            entries.select(ORDER_MONTH).union(new_entries.select(ORDER_MONTH))
        )
        stored = self.read(months)
        amended = amendment.apply(stored) if amendment else stored
        flagged = flag_matching_keys(
            amended, entries.select(self.order).distinct(), "replaced", probe=stored
        )
        merged = (
            flagged.filter("NOT replaced")
            .drop("replaced")
            .unionByName(self._gathered(lines))
        )
        if amendment and (
            amendment_only_months := [
                month for month in amendment.months if month not in months
            ]
        ):
            merged = merged.unionByName(
                amendment.apply(self.read(amendment_only_months))
            )
            months += amendment_only_months
        self._write(months, merged, run_no)

    def _write(
        self, months: Sequence[date | None], lines: DataFrame, run_no: int | None
    ) -> None:
        self.store.rewrite(
            self.layer,
            self.name,
            with_settings(lines, CONCURRENT_WRITER_SETTINGS),
            ORDER_MONTH,
            months,
            run_no,
        )

    @property
    def _index_name(self) -> str:
        return f"{self.name}_orders"

    def _last_run(self) -> int | None:
        return self.store.manifest(self.layer, self.name).stamp

    def _entries(self, lines: DataFrame) -> DataFrame:
        return lines.select(self.order, ORDER_MONTH, DELIVERED_AT).distinct()

    def _dated(self, lines: DataFrame) -> DataFrame:
        return with_delivery_time(lines).withColumn(
            ORDER_MONTH, month_start(col(self.day))
        )

    def _gathered(self, lines: DataFrame) -> DataFrame:
        """Rebalance each month into a few partitions to avoid small files. Spark splits large partitions further.

        The writer sorts by month anyway. Also sorting by order number clusters lines that share most values.
        """
        salted = self._dated(lines).withColumn(
            "slice", spark_partition_id() % MONTH_SLICES
        )
        rebalanced = salted.hint("rebalance", ORDER_MONTH, "slice").drop("slice")
        return rebalanced.sortWithinPartitions(ORDER_MONTH, self.order)

    def _sorted_in_place(self, stored: DataFrame) -> DataFrame:
        """Sort stored lines for the writer without a shuffle. Each input split produces one file per month in it.

        A split's months are spread over several tasks, because a whole split is too large for one to sort in memory.
        """
        lines = self._dated(stored)
        task_index = zeroifnull(F.month(self.day)) % TASKS_PER_SPLIT
        partitioned = union_all(
            lines.filter(task_index == i) for i in range(TASKS_PER_SPLIT)
        )
        return partitioned.sortWithinPartitions(ORDER_MONTH, self.order)


def collect_order_months(lines: DataFrame) -> list[date | None]:
    """Collect the distinct order months to the driver. The result is small, with at most one value per month."""
    return [month for (month,) in lines.select(ORDER_MONTH).distinct().collect()]


def with_delivery_time(rows: DataFrame) -> DataFrame:
    """Add a null ``delivered_at`` column if it is missing."""
    return (
        rows
        if DELIVERED_AT in rows.columns
        else rows.withColumn(DELIVERED_AT, lit(None).cast("timestamp"))
    )
