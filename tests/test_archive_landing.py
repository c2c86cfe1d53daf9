"""Tests that archived files are compressed on landing and read back with their original content."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

from starloom.plans.warehouse import LINE_ARCHIVE, LINE_SCHEMA, Export
from starloom.sources.feeds import Feed
from tests.support import to_multiset, create_dataframe


def test_landed_archive_is_compressed_and_round_trips(spark, tmp_path):
    export = Export(spark, tmp_path)
    csv_lines = ["cid,cntry", *(f"K{i},United States" for i in range(2000))]
    archive_rows = [
        (line_number, Feed.LOCATIONS, "a.csv", line_number, line)
        for line_number, line in enumerate(csv_lines, 1)
    ]
    create_dataframe(spark, LINE_SCHEMA, archive_rows).write.parquet(
        export.path(LINE_ARCHIVE)
    )
    landed_df = export.land_archive([Feed.LOCATIONS])[0].read(spark)

    assert (
        0
        < sum(
            Path(urlparse(file).path).stat().st_size for file in landed_df.inputFiles()
        )
        < sum(map(len, csv_lines)) / 3
    )
    assert to_multiset(landed_df) == to_multiset(
        line.split(",") for line in csv_lines[1:]
    )
