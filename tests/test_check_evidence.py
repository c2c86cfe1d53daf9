"""Tests that violation counts, samples and printed rows come from a single evaluation, regardless of table contents."""

from __future__ import annotations

import pytest

from starloom.plans.gold import GOLD_TABLES
from starloom.plans.refresh import print_rows, report_checks
from starloom.quality.suites import gold_suite, silver_suite
from starloom.sources.stores import AUDIT, GOLD
from tests.support import to_multiset, count_spark_jobs
from tests.test_checks import (
    TODAY,
    invalid_star_schema,
    faulty_silver,
    make_silver_reader,
)


@pytest.mark.parametrize(
    "make_suite",
    [faulty_silver, lambda spark: silver_suite(make_silver_reader(spark, {}), TODAY)],
    ids=["faulty", "empty"],
)
def test_evaluated_suite_returns_same_counts_and_samples(spark, make_suite):
    suite = make_suite(spark)
    evaluated_suite = suite.evaluated()

    assert to_multiset(evaluated_suite.report()) == to_multiset(suite.report())
    assert to_multiset(evaluated_suite.samples()) == to_multiset(suite.samples())


def test_counts_and_samples_do_not_rescan_checked_tables(spark, store, monkeypatch):
    read_table = invalid_star_schema(spark)
    gold_files = {
        file
        for name in GOLD_TABLES
        for file in store.publish(GOLD, name, read_table(name)).inputFiles()
    }
    scanned_files = set()
    original_publish = store.publish

    def publish_spy(layer, name, df):
        scanned_files.update(df.inputFiles())
        return original_publish(layer, name, df)

    monkeypatch.setattr(store, "publish", publish_spy)
    report_checks(store, gold_suite(store.layer(GOLD)), samples=True)

    assert scanned_files and not scanned_files & gold_files
    assert to_multiset(store.read(AUDIT, "gold_checks")) == to_multiset(
        gold_suite(read_table).report()
    )
    assert to_multiset(store.read(AUDIT, "gold_samples")) == to_multiset(
        gold_suite(read_table).samples()
    )


@pytest.mark.parametrize("count", [0, 250])
def test_prints_all_rows_in_one_spark_job(spark, capsys, count):
    df = (
        spark.range(1000, numPartitions=1)
        .filter(f"id < {count}")
        .selectExpr("concat('row ', id) AS text")
    )

    assert count_spark_jobs(spark, lambda: print_rows("title", df)) == 1
    output = capsys.readouterr().out
    assert output.count("|row ") == count and "only showing" not in output
