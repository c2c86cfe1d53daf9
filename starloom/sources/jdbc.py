"""JDBC table store that maps each layer to a database schema."""

from __future__ import annotations

import logging
import os
from collections.abc import Iterable
from dataclasses import dataclass, field, fields
from functools import cached_property
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id
from pyspark.sql.types import IntegralType, StringType, StructType

from starloom.sources.files import SharedPath
from starloom.sources.scratch import materialise, is_local_mode, scratch_folder
from starloom.sources.stores import TableStore

log = logging.getLogger(__name__)

SETTING_PREFIX = "spark.starloom.jdbc."
ENV_VAR_PREFIX = "STARLOOM_JDBC_"
JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
MAX_LOAD_ATTEMPTS = 3
# Each loaded row gets a slice ID in an indexed column, which is used to range-partition parallel reads.
SLICE, SLICES = "load_slice", 1024
# With table-level locking, Derby loads twice as fast and does not hold per-row locks in memory.
EMBEDDED_PROPERTIES = {
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "3600",
}


@dataclass(frozen=True)
class JdbcSettings:
    """JDBC connection details, parallelism and batch size."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    connections: int = 8
    batch_rows: int = 10_000

    @classmethod
    def configured(cls, spark: SparkSession) -> JdbcSettings | None:
        """Read ``spark.starloom.jdbc.NAME``, or else the variable ``STARLOOM_JDBC_NAME``, for each field.

        Returns ``None`` if no URL is set.
        """
        values = {}
        for setting in fields(cls):
            name = setting.name
            raw_value = spark.conf.get(SETTING_PREFIX + name, None) or os.environ.get(
                ENV_VAR_PREFIX + name.upper()
            )
            if raw_value:
                values[name] = (
                    int(raw_value) if isinstance(setting.default, int) else raw_value
                )
        return cls(**values) if "url" in values else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> JdbcSettings:
        """Return settings for a new in-process Derby database, for experimenting in local mode."""
        scheme, _, folder = (
            SharedPath(spark, scratch_folder(spark, "database"))
            .qualified()
            .partition(":")
        )
        if scheme != "file" or not is_local_mode(spark):
            raise RuntimeError(
                f"an embedded database works only in local mode; set {SETTING_PREFIX}url"
            )
        for name, value in {
            **EMBEDDED_PROPERTIES,
            "derby.stream.error.file": f"{folder}/derby.log",
        }.items():
            spark._jvm.System.getProperties().putIfAbsent(name, value)
        return cls(f"jdbc:derby:{folder}/warehouse;create=true", connections=4)

    @property
    def dialect(self) -> str:
        """The SQL dialect, parsed from the JDBC URL."""
        return self.url.split(":")[1]

    def options(self) -> dict[str, str]:
        """Return the options for Spark's JDBC reader and writer, excluding the URL."""
        options = {"user": self.user, "password": self.password, "driver": self.driver}
        options |= {
            "fetchsize": str(self.batch_rows),
            "batchsize": str(self.batch_rows),
        }
        if self.dialect == "derby":
            # Derby stores strings as CLOBs, which do not support comparisons.
            options["pushDownPredicate"] = "false"
        return {name: value for name, value in options.items() if value is not None}


class JdbcStore(TableStore):
    """Table store backed by PostgreSQL or Derby."""

    def __init__(self, spark: SparkSession, settings: JdbcSettings) -> None:
        super().__init__(spark)
        self.settings = settings
        # Load one table at a time so concurrent writers never exceed the configured connection limit.
        self._turn = RLock()

    def create_layer(self, layer: str) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self._catalog}.{self._name(layer)}"
        )

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(
            f"{self._catalog}.{self._name(layer, name)}"
        )

    def read(self, layer: str, name: str) -> DataFrame:
        """Read the full table in evenly sized partitions over parallel connections.

        Externally loaded tables have no slice column, so each connection performs a full table scan.
        """
        table = self._name(layer, name)
        schema = self._read(table).schema
        if SLICE in schema.names:
            return self.read_by_range(layer, name, SLICE, 0, SLICES)
        return self._read(table, predicates=self.hash_slices(schema))

    def read_by_range(
        self, layer: str, name: str, column: str, lower: int, upper: int
    ) -> DataFrame:
        """Read the full table, range-partitioned on an integer column. This is cheaper if the column is indexed.

        The bounds only determine partition boundaries. Nulls and out-of-range values are still read.
        """
        table = self._name(layer, name)
        slices = self.settings.connections
        return self._read(
            table,
            column=column,
            lowerBound=lower,
            upperBound=upper,
            numPartitions=slices,
        ).drop(SLICE)

    def replace(self, layer: str, name: str, rows: DataFrame) -> None:
        """Load a staging table and swap it in atomically, so readers never see a partial load."""
        materialised_df = materialise(rows)
        with self._turn:
            self._load_exactly_once(
                materialised_df, self._name(layer, f"{name}_incoming")
            )
            self._transact(
                self.swap_statements(layer, name, replacing=self.exists(layer, name))
            )

    def swap_statements(self, layer: str, name: str, replacing: bool) -> list[str]:
        """Build the SQL statements that index the staging table and swap it in as the target table."""
        staging_table = self._name(layer, f"{name}_incoming")
        index_name = self._name(f"slices_{uuid4().hex}")
        rename_sql = (
            "RENAME TABLE {} TO {}"
            if self.settings.dialect == "derby"
            else "ALTER TABLE {} RENAME TO {}"
        )
        return [
            f"CREATE INDEX {index_name} ON {staging_table} ({_quote_identifier(SLICE)})",
            *([f"DROP TABLE {self._name(layer, name)}"] if replacing else []),
            rename_sql.format(staging_table, self._name(name)),
        ]

    def _transact(self, statements: Iterable[str]) -> None:
        """Run statements in one transaction. Both databases can roll back a drop, so a crash never loses a table."""
        properties = self.spark._jvm.java.util.Properties()
        for option, value in self.settings.options().items():
            properties.setProperty(option, value)
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(
            self.settings.url, properties
        )
        connection.setAutoCommit(False)
        try:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _load_exactly_once(self, df: DataFrame, table: str) -> None:
        """Load the table, retrying on a row count mismatch: a task rerun after its commit inserts duplicates."""
        expected_count = df.count()
        for _ in range(MAX_LOAD_ATTEMPTS):
            self._load(df, table)
            loaded_count = self._read(
                f"(SELECT COUNT(*) AS n FROM {table}) counted"
            ).first()[0]
            if loaded_count == expected_count:
                return
            log.warning(
                "%s received %d rows instead of %d", table, loaded_count, expected_count
            )
        raise RuntimeError(
            f"{table} did not receive exactly {expected_count} rows in {MAX_LOAD_ATTEMPTS} attempts"
        )

    def _load(self, df: DataFrame, table: str) -> None:
        # Use repartition because coalesce would also limit upstream parallelism to these few tasks.
        shuffled_df = df.repartition(self.settings.connections)
        stride = max(SLICES // self.settings.connections, 1)
        out_df = shuffled_df.withColumn(
            SLICE,
            spark_partition_id() * stride + monotonically_increasing_id() % stride,
        )
        out_df.write.jdbc(
            self.settings.url, table, "overwrite", self.settings.options()
        )

    def _read(self, table: str, **partitioning: object) -> DataFrame:
        with self._turn:
            return self.spark.read.jdbc(
                self.settings.url,
                table,
                properties=self.settings.options(),
                **partitioning,
            )

    def hash_slices(self, schema: StructType) -> list[str] | None:
        """Build hash partition predicates such that every row matches exactly one.

        The hash combines all integer and string columns to avoid key skew. Returns ``None`` if there are none.
        """
        num_partitions = self.settings.connections
        hash_function = (
            "HASHTEXT" if self.settings.dialect == "postgresql" else "LENGTH"
        )
        int_cols = [
            _quote_identifier(column.name)
            for column in schema
            if isinstance(column.dataType, IntegralType)
        ]
        string_cols = [
            _quote_identifier(column.name)
            for column in schema
            if isinstance(column.dataType, StringType)
        ]
        terms = [*int_cols, *(f"{hash_function}({column})" for column in string_cols)]
        if not terms:
            return None
        hash_expr = " + ".join(
            f"MOD(COALESCE({term}, 0), {num_partitions})" for term in terms
        )
        return [
            f"MOD(ABS({hash_expr}), {num_partitions}) = {index}"
            for index in range(num_partitions)
        ]

    def _name(self, *parts: str) -> str:
        """Normalise a schema or table name to the database's default case, so quoted and unquoted forms match."""
        if not all(part.isidentifier() for part in parts):
            raise ValueError(f"not a plain SQL name: {'.'.join(parts)}")
        name = ".".join(parts)
        return name.upper() if self.settings.dialect == "derby" else name.lower()

    @cached_property
    def _catalog(self) -> str:
        """Register the database as a Spark catalog for dialect-independent metadata operations; return its name."""
        name = f"database_{uuid4().hex}"
        options = {"url": self.settings.url, **self.settings.options()}
        self.spark.conf.set(f"spark.sql.catalog.{name}", JDBC_CATALOG)
        try:
            for option, value in options.items():
                self.spark.conf.set(f"spark.sql.catalog.{name}.{option}", value)
            self.spark.sql(f"SHOW NAMESPACES IN {name}")
        finally:
            # The catalog caches its options on first use, so credentials can be removed from the session config.
            for option in options:
                self.spark.conf.unset(f"spark.sql.catalog.{name}.{option}")
        return name


def _quote_identifier(column: str) -> str:
    return '"' + column.replace('"', '""') + '"'
