"""Test that the largest tables use ZSTD compression and lookup tables use Snappy."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from starloom.plans.gold import DIM_CUSTOMERS, FACT_SALES
from starloom.sources.feeds import Feed
from starloom.sources.stores import BRONZE, GOLD, SILVER, CatalogStore
from tests.support import to_multiset


@pytest.mark.parametrize(
    ("layer", "name", "codec"),
    [
        (BRONZE, Feed.CUSTOMERS, "ZSTD"),
        (SILVER, Feed.SALES, "ZSTD"),
        (GOLD, FACT_SALES, "ZSTD"),
        (GOLD, DIM_CUSTOMERS, "SNAPPY"),
    ],
)
def test_every_write_uses_table_compression_codec(
    spark, store, tmp_path, layer, name, codec
):
    df = spark.range(10, numPartitions=1)
    catalog_df = CatalogStore(
        spark, str(tmp_path / "catalog"), prefix="packed_"
    ).publish(layer, name, df)
    store.rewrite(layer, name, store.publish(layer, name, df))

    files = tmp_path.rglob("*.parquet")
    assert [
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    ] == [codec] * 3
    assert (
        to_multiset(store.read(layer, name))
        == to_multiset(catalog_df)
        == to_multiset(df)
    )
