"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from functools import partial
from itertools import cycle
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.session import run_concurrently
from starloom.sources.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks run as driver threads."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder under ``spark.checkpoint.dir`` that lasts until the application exits."""
    folder = f"{_scratch_root(spark).rstrip('/')}/{label}-{uuid4().hex}"
    SharedPath(spark, folder).make_temporary_folder()
    return folder


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, a Parquet
    table also supports downstream column pruning and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialise_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialise independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialise, df) for df in dfs]
    )


def make_iteration_materialiser(
    spark: SparkSession,
) -> Callable[[DataFrame], DataFrame]:
    """Return a ``materialise`` variant for loops that alternates between two paths.

    Older results are overwritten, so each iteration may read only the previous iteration's output.
    """
    folder = scratch_folder(spark, "passes")
    subfolders = cycle("ab")

    def materialise_iteration(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{next(subfolders)}"
        rows.write.parquet(path, "overwrite")
        return spark.read.schema(rows.schema).parquet(path)

    return materialise_iteration


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()
