"""Helpers for running Python on the executors in Arrow batches of bounded size."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from starloom.sources.files import SharedPath
from starloom.sources.scratch import scratch_folder

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# The vectorised code needs tens of bytes of memory per character, so Spark's default of 64 MB is too large.
BATCH_BYTES = 1 << 20

_PACKAGE = Path(__file__).parents[1]
_ARCHIVE = "starloom-workers.zip"
_upload_lock = Lock()


def batch_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, once: bool = False
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to one batch of values at a time.

    Spark re-evaluates the UDF for every other Python UDF that reads its result. ``once`` prevents that by marking
    it nondeterministic, which also blocks filter pushdown.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, batches)
        _release_memory()

    prepare_workers(SparkSession.active())
    udf = arrow_udf(process_batches, return_type)
    return udf.asNondeterministic() if once else udf


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df`` and return all rows that it yields."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(batch)
        _release_memory()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless it is already configured, and ship the library to the workers."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    with _upload_lock:
        # If the library runs from an archive, spark-submit has already shipped it.
        if _PACKAGE.is_dir() and not any(
            name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            archive = SharedPath(
                spark, f"{scratch_folder(spark, 'library')}/{_ARCHIVE}"
            )
            archive.write_bytes(_zip_sources())
            spark.sparkContext.addPyFile(archive.qualified())


def _release_memory() -> None:
    """Release unused memory after a task. Spark keeps idle workers alive, and each would retain its peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
