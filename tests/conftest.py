"""Shared pytest fixtures."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.sources.stores import ParquetStore
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import (
    LARGE_TABLE_SETTINGS,
    configured,
    sample_export_path,
    start_session,
)


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture
def store(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory):
    """Return the path to a copy of the smallest sample export with edge-case rows appended to each table."""
    folder = tmp_path_factory.mktemp("odd_export")
    for name, rows in EDGE_CASE_ROWS.items():
        base = pq.read_table(f"{sample_export_path('sf0.001')}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(base.column_names, row, strict=True)) for row in rows],
            base.schema,
        )
        pq.write_table(pa.concat_tables([base, edge_cases]), folder / f"{name}.parquet")
    return str(folder)
