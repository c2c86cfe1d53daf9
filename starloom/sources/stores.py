"""Storage backends for warehouse tables. Each table is identified by layer and name."""

from __future__ import annotations

import json
import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starloom.operators.frames import union_all
from starloom.sources.files import SharedPath
from starloom.sources.scratch import scratch_folder

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
# Layer for operational metadata: quality check results, rejected rows and job progress.
AUDIT = "audit"

PREVIEW_ROWS = 5

# Tables with one row per sales line, which account for most of the warehouse's storage.
SALES_LINE_TABLES = ("crm_sales_details", "fact_sales")

# The placeholder Spark uses in folder names for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Returns a layer's table by name, whether it is stored or derived on the fly.
TableReader = Callable[[str], DataFrame]


class TableStore(ABC):
    """Storage interface required by a full refresh."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def create_layer(self, layer: str) -> None:
        """Create the layer if it does not exist."""

    @abstractmethod
    def exists(self, layer: str, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, layer: str, name: str) -> DataFrame:
        """Read the full table."""

    @abstractmethod
    def replace(self, layer: str, name: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""

    def layer(self, layer: str) -> TableReader:
        """Return a reader for the tables in a layer."""
        return partial(self.read, layer)

    def publish(self, layer: str, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table, creating its layer if needed, and return the stored table."""
        self.create_layer(layer)
        self.replace(layer, name, rows)
        return self.read(layer, name)

    def preview(self, layer: str, name: str, rows: int = PREVIEW_ROWS) -> DataFrame:
        """Return a few arbitrary rows without a full table scan."""
        return self.read(layer, name).limit(rows)

    def save_state(self, name: str, state: dict) -> None:
        """Persist a small state record, such as job progress, alongside the tables."""
        self.publish(
            AUDIT,
            name,
            self.spark.range(1, numPartitions=1).select(
                lit(json.dumps(state)).alias("state")
            ),
        )

    def load_state(self, name: str) -> dict:
        """Return the state last saved under this name, or an empty dict if there is none."""
        row = self.read(AUDIT, name).first() if self.exists(AUDIT, name) else None
        return json.loads(row.state) if row else {}


class FileStore(TableStore):
    """Base class for stores that write each table as Parquet under ``location/layer/name``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark)
        self.location = SharedPath(spark, location).qualified()

    def path(self, layer: str, name: str) -> str:
        """Return the path to the table's folder."""
        return f"{self.location}/{layer}/{name}"

    def save_state(self, name: str, state: dict) -> None:
        self._state_file(name).write_text(json.dumps(state))

    def load_state(self, name: str) -> dict:
        state_file = self._state_file(name)
        try:
            return json.loads(state_file.read_text()) if state_file.exists() else {}
        except json.JSONDecodeError:
            # The file was truncated by a crash, so treat the state as never saved.
            return {}

    def _state_file(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/state/{name}.json")


class CatalogStore(FileStore):
    """Store that registers tables in the session catalog, so they can be queried in SQL as ``layer.name``.

    ``prefix`` is prepended to each layer name so that multiple warehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, location: str, prefix: str = "") -> None:
        super().__init__(spark, location)
        self.prefix = prefix

    @classmethod
    def configured(cls, spark: SparkSession) -> CatalogStore:
        """The store that ``spark.starloom.catalog.prefix`` and ``spark.starloom.catalog.location`` name.

        By default its files last as long as its tables do: they lie in Spark's warehouse folder, or in scratch
        space if the catalog ends with the application.
        """
        location = spark.conf.get("spark.starloom.catalog.location", None)
        if (
            not location
            and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        ):
            location = scratch_folder(spark, "warehouse")
        prefix = spark.conf.get("spark.starloom.catalog.prefix", "starloom_")
        return cls(
            spark,
            location or f"{spark.conf.get('spark.sql.warehouse.dir')}/{prefix}tables",
            prefix,
        )

    def sql_name(self, layer: str, name: str) -> str:
        """Return the schema-qualified table name."""
        return f"{self.prefix}{layer}.{name}"

    def create_layer(self, layer: str) -> None:
        self.spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:layer) LOCATION :folder",
            args={"layer": self.prefix + layer, "folder": f"{self.location}/{layer}"},
        )

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(self.sql_name(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.sql_name(layer, name))

    def replace(self, layer: str, name: str, rows: DataFrame) -> None:
        writer = rows.write.options(**_compression_options(layer, name))
        writer.saveAsTable(
            self.sql_name(layer, name),
            "parquet",
            "overwrite",
            path=self.path(layer, name),
        )


@dataclass
class Manifest:
    """Metadata listing the folders that make up a Parquet table. Saving the manifest commits a change.

    Attributes:
        folders: maps each subfolder to the ID of the copy containing it. The key ``""`` selects an entire copy.
        stamp: a commit marker, such as a batch ID, that lets a job check whether its change was already applied.
    """

    schema: dict | None = None
    folders: dict[str, int] = field(default_factory=lambda: {"": 0})
    partition_by: str | None = None
    stamp: int | None = None
    version: int = 0


class ParquetStore(FileStore):
    """Manifest-based Parquet store that needs no catalog. Used by incremental and streaming jobs.

    ``replace`` writes directly to the folder ``name``. A job cannot overwrite its own input, so ``rewrite`` uses
    copy-on-write: it writes to a sibling folder (``name.1`` or the next unused one), then updates the manifest.
    Changed rows are written only once, and a failed rewrite leaves the table unchanged. Concurrent writes to a
    table are not supported.
    """

    @classmethod
    def temporary(cls, spark: SparkSession) -> ParquetStore:
        """Create an empty store in scratch storage that lasts until the application exits."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def create_layer(self, layer: str) -> None:
        SharedPath(self.spark, f"{self.location}/{layer}").make_folder()

    def exists(self, layer: str, name: str) -> bool:
        return self.manifest(layer, name).schema is not None

    def read(self, layer: str, name: str) -> DataFrame:
        manifest = self.manifest(layer, name)
        if manifest.schema is None:
            return self.spark.read.parquet(self.path(layer, name))
        schema = StructType.fromJson(manifest.schema)
        paths = defaultdict(list)
        for folder, copy_id in manifest.folders.items():
            root = self._copy(layer, name, copy_id)
            paths[root].append(f"{root}/{folder}")
        dfs = [
            self.spark.read.schema(schema)
            .option("basePath", root)
            .parquet(*paths[root])
            for root in paths
        ]
        if not dfs:
            return self.spark.range(0).select(
                [lit(None).cast(col.dataType).alias(col.name) for col in schema]
            )
        return union_all(df.select(schema.names) for df in dfs)

    def manifest(self, layer: str, name: str) -> Manifest:
        """Load the latest manifest. Writes alternate between two files, so a crash leaves the previous one intact."""
        manifests = (
            Manifest(**self.load_state(f"{layer}.{name}.{slot}")) for slot in (0, 1)
        )
        return max(manifests, key=lambda manifest: manifest.version)

    def replace(
        self, layer: str, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        _overwrite(
            rows,
            self.path(layer, name),
            partition_by,
            _compression_options(layer, name),
        )
        self._publish(
            layer, name, Manifest(rows.schema.jsonValue(), partition_by=partition_by)
        )

    def create_empty(self, layer: str, name: str, schema: StructType) -> None:
        """Create or replace the table as an empty one, without writing any data files."""
        self._publish(layer, name, Manifest(schema.jsonValue(), folders={}))

    def replace_partition(
        self, layer: str, name: str, rows: DataFrame, column: str, value: int
    ) -> None:
        """Idempotently overwrite the partition ``column=value``. Only valid for tables that never use ``rewrite``."""
        _overwrite(rows, f"{self.path(layer, name)}/{column}={value}")
        schema = StructType(list(rows.schema)).add(column, "long")
        self._publish(layer, name, Manifest(schema.jsonValue(), partition_by=column))

    def replace_sifted(
        self, layer: str, name: str, rows: DataFrame, flag_col: str, columns: list[str]
    ) -> DataFrame:
        """Overwrite the table with ``columns`` of the valid rows and return the rejected rows.

        Rows are split in a single pass on the boolean column ``flag_col``, which is true for valid rows.
        """
        path = self.path(layer, name)
        rejected_schema = rows.drop(flag_col).schema
        _overwrite(rows, path, flag_col)
        for flag_value in ("true", "false"):
            SharedPath(self.spark, f"{path}/{flag_col}={flag_value}").make_folder()
        self._publish(
            layer,
            name,
            Manifest(rows.select(columns).schema.jsonValue(), {f"{flag_col}=true": 0}),
        )
        return self.spark.read.schema(rejected_schema).parquet(
            f"{path}/{flag_col}=false"
        )

    def append(
        self, layer: str, name: str, rows: DataFrame, stamp: int | None = None
    ) -> None:
        """Atomically append rows to an unpartitioned table. Keeps the current commit marker if ``stamp`` is omitted."""
        manifest = self.manifest(layer, name)
        folder = f"added-{manifest.version}"
        copy_id = manifest.folders.get("", 0)
        _overwrite(
            rows,
            f"{self._copy(layer, name, copy_id)}/{folder}",
            None,
            _compression_options(layer, name),
        )
        stamp = manifest.stamp if stamp is None else stamp
        self._publish(
            layer,
            name,
            Manifest(
                rows.schema.jsonValue(),
                manifest.folders | {folder: copy_id},
                stamp=stamp,
            ),
        )

    def rewrite(
        self,
        layer: str,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        partitions: Iterable[date | int | None] | None = None,
        stamp: int | None = None,
    ) -> None:
        """Replace the table, or only the listed ``partitions``, with rows that may derive from the table itself."""
        manifest = self.manifest(layer, name)
        copy_id = next(
            candidate_id
            for candidate_id in count()
            if candidate_id not in manifest.folders.values()
        )
        _overwrite(
            rows,
            self._copy(layer, name, copy_id),
            partition_by,
            _compression_options(layer, name),
        )
        folders = {"": copy_id}
        if partitions is not None:
            replaced = {
                f"{partition_by}={NULL_PARTITION if value is None else value}"
                for value in partitions
            }
            current = (
                self._partitions(layer, name, manifest.folders[""])
                if "" in manifest.folders
                else manifest.folders
            )
            folders = {
                folder: current_id
                for folder, current_id in current.items()
                if folder not in replaced
            }
            folders |= self._partitions(layer, name, copy_id)
        self._publish(
            layer, name, Manifest(rows.schema.jsonValue(), folders, partition_by, stamp)
        )

    def stamp(self, layer: str, name: str, stamp: int) -> None:
        """Set the table's commit marker without changing its data."""
        self._publish(layer, name, replace(self.manifest(layer, name), stamp=stamp))

    def purge(self, layer: str, name: str) -> None:
        """Overwrite copies that the manifest no longer references with an empty DataFrame."""
        active_copy_ids = self.manifest(layer, name).folders.values()
        empty_df = self.read(layer, name).limit(0)
        for folder in SharedPath(self.spark, f"{self.location}/{layer}").children():
            copy_match = re.fullmatch(rf"{re.escape(name)}(?:\.([0-9]+))?", folder)
            if copy_match and int(copy_match[1] or 0) not in active_copy_ids:
                _overwrite(empty_df, f"{self.location}/{layer}/{folder}")

    def _publish(self, layer: str, name: str, manifest: Manifest) -> None:
        manifest.version = self.manifest(layer, name).version + 1
        self.save_state(f"{layer}.{name}.{manifest.version % 2}", asdict(manifest))

    def _partitions(self, layer: str, name: str, copy_id: int) -> dict[str, int]:
        children = SharedPath(self.spark, self._copy(layer, name, copy_id)).children()
        return {child: copy_id for child in children if "=" in child}

    def _copy(self, layer: str, name: str, copy_id: int) -> str:
        return (
            f"{self.path(layer, name)}.{copy_id}" if copy_id else self.path(layer, name)
        )


def _compression_options(layer: str, name: str) -> dict[str, str]:
    """Return writer options that enable Zstandard compression for bronze and sales line tables.

    Lookup tables keep the session's codec. Spark estimates table size from file size, so stronger
    compression could cause it to broadcast tables that do not fit in memory.
    """
    return (
        {"compression": "zstd"} if layer == BRONZE or name in SALES_LINE_TABLES else {}
    )


def _overwrite(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    options: dict | None = None,
) -> None:
    rows.write.options(partitionOverwriteMode="static", **(options or {})).parquet(
        path, "overwrite", partition_by
    )
