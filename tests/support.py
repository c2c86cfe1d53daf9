"""Helpers for building small tables and for comparing results."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.definitions import expand_includes
from starloom.session import build_session
from starloom.sources.feeds import Feed

RUN_TIME = datetime(2025, 1, 1, tzinfo=UTC)

# Simulate large tables by disabling automatic broadcast joins and AQE partition coalescing.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def start_session() -> SparkSession:
    """Start a local SparkSession tuned for many short jobs on small tables."""
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "5000",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_export_path(scale_factor: str) -> str:
    """Return the sample export directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def connect_duckdb(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the export."""
    connection = duckdb.connect(config={"threads": 2})
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(export_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def query_export(export_dir: str, statement: str) -> list[tuple]:
    """Query an export with DuckDB and return the rows. The SQL may include library statements as ``${name}``."""
    return connect_duckdb(export_dir).sql(expand_includes(statement)).fetchall()


def create_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Create an Arrow table from rows and a Spark schema."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting Python workers in each test."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def january_timestamp(day: int, hour: int = 0) -> datetime:
    """Return a UTC delivery timestamp in January 2025, the month starting at ``RUN_TIME``."""
    return datetime(2025, 1, day, hour, tzinfo=UTC)


def make_sales_row(
    order: str | None,
    product: str | None = "P1",
    customer: int | None = 1,
    **overrides: int | None,
) -> tuple:
    """Build a raw sales row with valid defaults. ``overrides`` are keyed by column name without the ``sls_`` prefix."""
    defaults = (order, product, customer, 20240110, 20241215, 20241220, 20, 2, 10)
    return tuple(
        overrides.get(name.removeprefix("sls_"), value)
        for name, value in zip(Feed.SALES.columns, defaults)
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset, normalized for comparison across Spark, DuckDB and plain Python."""
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``explain`` for the given mode."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_spark_jobs(spark: SparkSession, func: Callable[[], object]) -> int:
    """Call ``func`` and return the number of Spark jobs it triggers."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return tuple(value) if isinstance(value, list) else value
