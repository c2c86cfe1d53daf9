"""A common interface for reading warehouse tables, whether persisted by a refresh or derived from an export."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starloom.functions.dates import as_utc
from starloom.plans import gold
from starloom.plans.refresh import Progress
from starloom.plans.silver import cleanse, silver_columns
from starloom.session import run_concurrently
from starloom.sources.csv_files import CsvSource, export_feed, restore_files
from starloom.sources.feeds import INGESTED_AT, Feed
from starloom.sources.scratch import materialise, materialise_all, scratch_folder
from starloom.sources.stores import (
    BRONZE,
    GOLD,
    SILVER,
    ParquetStore,
    TableReader,
    TableStore,
)

# The export timestamp. Every job on the export uses it as its run time, so results are reproducible.
RUN_TIME_SETTING = "spark.starloom.export.time"
DEFAULT_RUN_TIME = datetime(2025, 1, 1, tzinfo=UTC)
FIRST_RUN_SPAN = timedelta(days=14)

DELIVERY_TABLES = {
    Feed.CUSTOMERS: "crm_cust_delta",
    Feed.PRODUCTS: "crm_prd_delta",
    Feed.SALES: "crm_sales_delta",
}
LINE_ARCHIVE = "feed_lines"
LINE_SCHEMA = (
    "line_id bigint, feed string, file_name string, line_no int, line_text string"
)


class Warehouse(ABC):
    """Read access to the tables used by checks, reports and models."""

    def __init__(self, spark: SparkSession, run_time: datetime) -> None:
        self.spark = spark
        self.run_time = as_utc(run_time)

    @property
    def today(self) -> date:
        """The run date in UTC."""
        return self.run_time.date()

    @abstractmethod
    def raw(self, feed: str) -> DataFrame:
        """Return the feed's source columns before cleansing."""

    @abstractmethod
    def silver(self, feed: str) -> DataFrame:
        """Return the feed's silver table."""

    @abstractmethod
    def gold(self, name: str) -> DataFrame:
        """Return a star schema table. All three tables are consistent with each other."""

    @abstractmethod
    def wide_sales(self) -> DataFrame:
        """Return the star schema as one denormalised DataFrame."""

    def sales_with(self, *attributes: str) -> DataFrame:
        """Return ``wide_sales`` without surrogate keys and with only the given customer and product attributes."""
        return (
            self.wide_sales()
            .select(*gold.FACT_COLUMNS, *attributes)
            .drop(*gold.SURROGATE_KEYS.values())
        )

    def stored_silver(self, feeds: Iterable[str] = Feed) -> TableReader:
        """Return a reader for the given silver tables, materialised for repeated reads."""
        return self.silver

    def stored_gold(self) -> TableReader:
        """Return a reader for the star schema, materialised for repeated reads."""
        return self.gold

    def gold_with_stored_fact(self) -> TableReader:
        """Return a star schema reader for jobs that read only the fact table more than once."""
        return self.gold


class StoredWarehouse(Warehouse):
    """A warehouse backed by a table store whose last refresh completed."""

    def __init__(self, store: TableStore) -> None:
        progress = Progress.load(store)
        if not (progress and progress.complete):
            raise RuntimeError(
                "the warehouse has no finished refresh, so its tables may not belong together"
            )
        super().__init__(store.spark, datetime.fromisoformat(progress.run_time))
        self.store = store

    def raw(self, feed: str) -> DataFrame:
        return self.store.read(BRONZE, feed).select(Feed(feed).columns)

    def silver(self, feed: str) -> DataFrame:
        return self.store.read(SILVER, feed).select(silver_columns(Feed(feed)))

    def gold(self, name: str) -> DataFrame:
        return self.store.read(GOLD, name)

    def wide_sales(self) -> DataFrame:
        return gold.wide_sales(self.gold)


class Export(Warehouse):
    """A folder containing ``NAME.parquet`` for each feed, its incremental deliveries and an archive of CSV lines.

    Silver and gold tables are derived on demand, so a job computes only the columns it needs.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        export_time = spark.conf.get(RUN_TIME_SETTING, None)
        super().__init__(
            spark,
            datetime.fromisoformat(export_time) if export_time else DEFAULT_RUN_TIME,
        )
        self.folder = str(folder).rstrip("/")
        self._silver: dict[str, DataFrame] = {}
        self._dimensions: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        """Return the Parquet path of an exported table."""
        return f"{self.folder}/{table}.parquet"

    def raw(self, feed: str) -> DataFrame:
        return self._read(feed, Feed(feed).schema)

    def deliveries(self, feed: Feed) -> DataFrame:
        """Return the raw rows that arrived after the export, each with its ``ingestion_timestamp``."""
        return self._read(DELIVERY_TABLES[feed], feed.delivery_schema)

    def delivery_runs(self, feed: Feed) -> list[DataFrame]:
        """Split the deliveries into two incremental batches: the first two weeks, then the rest."""
        deliveries = self.deliveries(feed)
        in_first_run = col(INGESTED_AT) < lit(self.run_time + FIRST_RUN_SPAN)
        return [deliveries.filter(in_first_run), deliveries.filter(~in_first_run)]

    def all_records(self, feed: Feed) -> DataFrame:
        """Return the union of the exported raw rows and the incremental deliveries."""
        return self.raw(feed).unionByName(self.deliveries(feed).drop(INGESTED_AT))

    def feed_lines(self) -> DataFrame:
        """Return the CSV archive, with one row per physical line."""
        return self._read(LINE_ARCHIVE, LINE_SCHEMA)

    def land_tables(self) -> list[CsvSource]:
        """Write the six exported tables to a new landing folder as CSV files."""
        landing = scratch_folder(self.spark, "landing")
        return run_concurrently(
            self.spark,
            [partial(export_feed, self.raw(feed), feed, landing) for feed in Feed],
        )

    def land_archive(self, feeds: Iterable[Feed] = Feed) -> list[CsvSource]:
        """Restore the archived CSV files of the given feeds to a new landing folder, gzipped."""
        landing = scratch_folder(self.spark, "landing")
        lines = self.feed_lines()
        restore_tasks = [
            partial(restore_files, lines, feed, landing, compress=True)
            for feed in feeds
        ]
        return run_concurrently(self.spark, restore_tasks)

    def silver(self, feed: str) -> DataFrame:
        if feed not in self._silver:
            self._silver[feed] = cleanse(Feed(feed), self.raw(feed), self.run_time)
        return self._silver[feed]

    def dimensions(
        self, names: Iterable[str] = gold.DIMENSIONS
    ) -> dict[str, DataFrame]:
        """Return the given dimensions by name. Surrogate keys are assigned once, so all readers see the same keys."""
        missing = [name for name in names if name not in self._dimensions]
        build_tasks = [partial(gold.dimension, name, self.silver) for name in missing]
        self._dimensions.update(zip(missing, run_concurrently(self.spark, build_tasks)))
        return {name: self._dimensions[name] for name in names}

    def gold(self, name: str) -> DataFrame:
        if name == gold.FACT_SALES:
            return gold.fact_sales(self.silver(Feed.SALES), *self.dimensions().values())
        return self.dimensions([name])[name]

    def wide_sales(self) -> DataFrame:
        # Joining full dimension rows on the natural keys takes two joins instead of four.
        joined = gold.join_dimensions(
            self.silver(Feed.SALES), *self.dimensions().values()
        )
        return joined.select(
            *gold.FACT_COLUMNS, *gold.CUSTOMER_COLUMNS, *gold.PRODUCT_COLUMNS
        )

    def sales_with(self, *attributes: str) -> DataFrame:
        def prune_columns(name: str) -> DataFrame:
            dim_df, (_, join_key) = (
                gold.build_dimension_rows(name, self.silver),
                gold.NATURAL_KEYS[name],
            )
            return dim_df.select(
                [
                    column
                    for column in dim_df.columns
                    if column in (join_key, *attributes)
                ]
            )

        joined = gold.join_dimensions(
            self.silver(Feed.SALES),
            *materialise_all(*map(prune_columns, gold.DIMENSIONS)),
        )
        fact_columns = [
            name
            for name in gold.FACT_COLUMNS
            if name not in gold.SURROGATE_KEYS.values()
        ]
        return joined.select(*fact_columns, *attributes)

    def stored_silver(self, feeds: Iterable[str] = Feed) -> TableReader:
        store = ParquetStore.temporary(self.spark)
        write_tasks = {
            feed: partial(store.publish, SILVER, feed, self.silver(feed))
            for feed in feeds
        }
        self._silver.update(
            zip(write_tasks, run_concurrently(self.spark, write_tasks.values()))
        )
        return store.layer(SILVER)

    def stored_gold(self) -> TableReader:
        store = ParquetStore.temporary(self.spark)
        self.build_star(store)
        return store.layer(GOLD)

    def build_star(self, store: TableStore) -> None:
        """Overwrite the star schema in ``store``. Materialise customers first to avoid cleansing them on every scan."""
        self.stored_silver([Feed.CUSTOMERS])
        gold.build_gold(store, self.silver)

    def gold_with_stored_fact(self) -> TableReader:
        return {
            gold.FACT_SALES: materialise(self.gold(gold.FACT_SALES)),
            **self.dimensions(),
        }.__getitem__

    def _read(self, table: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))


def open_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Open the folder as a stored warehouse if a refresh has written to it, otherwise as an export."""
    store = ParquetStore(spark, str(folder))
    return StoredWarehouse(store) if Progress.load(store) else Export(spark, folder)
