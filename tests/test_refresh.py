"""Test the warehouse lifecycle through the CLI: refresh, inspect, interrupt, resume, merge and publish."""

from __future__ import annotations

import json
import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest

from starloom.cli import main
from starloom.config import ConfigError, WarehouseConfig
from starloom.jobs import JOBS
from starloom.plans import refresh
from starloom.plans.gold import FACT_SALES
from starloom.plans.queries import warehouse_preview
from starloom.plans.warehouse import StoredWarehouse
from starloom.sources.feeds import Feed
from starloom.sources.jdbc import JdbcSettings, JdbcStore
from starloom.sources.stores import AUDIT, BRONZE, GOLD
from starloom.streaming.daily_sales import DAILY_SALES
from tests.support import (
    RUN_TIME,
    to_multiset,
    configured,
    create_dataframe,
    january_timestamp,
    make_sales_row,
)

# Minimal synthetic retail dataset.
FEED_CSV_LINES = {
    Feed.CUSTOMERS: [
        "2,K2, Ben ,Reed,m,,2021-05-01",
        "1,K1,Old,Quill,S,F,2020-01-01",
        "1,K1,Ada,Quill,M,F,2021-01-01",
    ],
    Feed.PRODUCTS: [
        "10,SH-TT-P1,Tent,40,M ,2020-01-01,",
        "11,SH-TT-P1,Tent II,50,M ,2022-01-01,",
    ],
    Feed.SALES: [
        "A,P1,1,20240110,20240112,20240120,,2,10",
        "B,P9,2,0,20240112,20240120,30,3,",
        ",P1,1,,,,,,",
    ],
    Feed.DEMOGRAPHICS: ["NASK2,1990-04-01,male"],
    Feed.LOCATIONS: ["K-1,DE"],
    Feed.CATEGORIES: ["SH_TT,Shelter,Tents,No"],
}
OUTPUT_COLUMNS = [
    "order_number",
    "order_date",
    "sales_amount",
    "price",
    "first_name",
    "gender",
    "country",
    "product_name",
]
SALES = [
    ("A", date(2024, 1, 10), 20, 10.0, "Ada", "Female", "Germany", "Tent II"),
    ("B", None, 30, 10.0, "Ben", "Male", None, None),
]
QUIET_FLAGS = ("--quiet", "--no-samples")


class PipelineHarness:
    """Write a config file for the feeds in ``landing`` and run CLI commands with it."""

    def __init__(self, spark, landing, folder, kind="parquet"):
        self.landing = landing
        self.folder = folder
        self.file = folder / "warehouse.toml"
        feeds_toml = "".join(f'{feed} = "{landing / feed}"\n' for feed in Feed)
        self.file.write_text(
            f'[storage]\nkind = "{kind}"\nlocation = "{folder / "tables"}"\n[feeds]\n{feeds_toml}'
        )
        self.store = WarehouseConfig.read(self.file).store(spark)

    def run(self, *args):
        return main(["--config", str(self.file), *map(str, args)])

    def sales(self):
        return to_multiset(
            StoredWarehouse(self.store).wide_sales().select(OUTPUT_COLUMNS)
        )


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    folder = tmp_path_factory.mktemp("landing")
    for feed, lines in FEED_CSV_LINES.items():
        (folder / feed).mkdir()
        (folder / feed / "export.csv").write_text(
            "\n".join([",".join(feed.columns), *lines])
        )
    return folder


@pytest.fixture(scope="module")
def refreshed(spark, landing, tmp_path_factory):
    harness = PipelineHarness(spark, landing, tmp_path_factory.mktemp("shop"))
    assert harness.run("refresh", "--run-time", "2025-01-01") == 0
    return harness


@pytest.fixture
def shop(spark, refreshed, tmp_path):
    """Return a harness for a copy of the refreshed warehouse that a test can safely modify."""
    shutil.copytree(refreshed.folder / "tables", tmp_path / "tables")
    return PipelineHarness(spark, refreshed.landing, tmp_path)


@pytest.fixture
def deliveries(spark, tmp_path):
    folder = str(tmp_path / "deliveries")
    create_dataframe(
        spark,
        Feed.SALES.delivery_schema,
        [(*make_sales_row("B", customer=2), january_timestamp(2))],
    ).write.parquet(folder)
    return folder


def test_refresh_builds_star_schema_and_writes_audit_reports(refreshed):
    assert refreshed.sales() == to_multiset(SALES)
    read_audit = refreshed.store.layer(AUDIT)
    assert to_multiset(read_audit("silver_checks").select("passed")) == to_multiset(
        [(True,)] * 10
    )
    assert to_multiset(read_audit("gold_checks").filter("NOT passed")) == to_multiset(
        [(GOLD, "fact_orphans", 1, False)]
    )
    assert ("cntry", "Germany", 1) in to_multiset(read_audit("silver_profiles"))


def test_reads_are_rejected_until_interrupted_refresh_is_resumed(shop, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(refresh, "build_fact", raise_storage_error)
        shop.run("refresh", "--from", "gold", "--run-time", "2025-02-01")
    with pytest.raises(RuntimeError, match="no finished refresh"):
        StoredWarehouse(shop.store)

    for finished_step in ("load_bronze", "build_silver", "build_dimensions"):
        monkeypatch.setattr(refresh, finished_step, raise_storage_error)
    assert shop.run("refresh", "--resume") == 0
    assert StoredWarehouse(shop.store).today == date(2025, 2, 1)
    assert shop.sales() == to_multiset(SALES)


def test_resume_over_previous_load_never_mixes_new_dimensions_with_stale_fact(
    spark, shop, deliveries, tmp_path, monkeypatch, caplog
):
    shutil.copytree(shop.landing, tmp_path / "later")
    (tmp_path / "later" / Feed.CUSTOMERS / "more.csv").write_text(
        "header\n0,K0,Zoe,First,S,F,2024-01-01"
    )
    harness = PipelineHarness(spark, tmp_path / "later", tmp_path)
    for step in ("build_silver", "build_fact"):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(refresh, step, lambda *_: 1 / 0)
            harness.run("refresh", "--resume", *QUIET_FLAGS)
        for command in (
            (("merge", Feed.SALES), ("stream", "facts"))
            if step == "build_silver"
            else ()
        ):
            with pytest.raises(SystemExit):
                harness.run(*command, deliveries)
    assert (
        harness.run("preview", "gold") == 0 and "may not belong together" in caplog.text
    )
    assert harness.run("refresh", "--resume", *QUIET_FLAGS) == 0

    assert harness.sales() == to_multiset(SALES)
    assert to_multiset(
        harness.store.read(GOLD, FACT_SALES).select("customer_key")
    ) == to_multiset([(2,), (3,)])


def test_refresh_merge_and_ingest_work_on_same_warehouse(
    spark, landing, deliveries, tmp_path, capsys
):
    shutil.copytree(landing, tmp_path / "landing")
    harness = PipelineHarness(spark, tmp_path / "landing", tmp_path)
    assert harness.run("refresh") == 0
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in (
            "value profiles",
            "Germany",
            '"order_number":"B"',
            "gold.dim_products",
        )
    )

    assert (
        harness.run("merge", Feed.SALES, deliveries)
        == harness.run("merge", Feed.SALES, deliveries)
        == 0
    )
    assert harness.run("refresh", "--from", "gold", *QUIET_FLAGS) == 0
    (harness.landing / Feed.SALES / "more.csv").write_text(
        "header\nC,P1,1,20240110,20240112,20240120,20,2,10"
    )
    assert harness.run("ingest", Feed.SALES) == 0
    monthly_rows = JOBS["sales_layer_reconciliation"](
        spark, tmp_path / "tables"
    ).collect()

    assert to_multiset(
        harness.store.read(BRONZE, Feed.SALES).select("sls_ord_num")
    ) == to_multiset(zip([*"ABBC", None]))
    assert JOBS["dq_sales_dates"](spark, tmp_path / "tables").columns == [
        *Feed.SALES.columns,
        "dwh_create_date",
    ]
    assert all(
        row.bronze_lines >= row.silver_lines == row.gold_lines for row in monthly_rows
    )

    assert harness.run("refresh", "--from", "silver", "--strict", *QUIET_FLAGS) == 0
    assert {(row[0], row[1]) for row in harness.sales()} == {
        (order, date(2024, 1, 10)) for order in "ABC"
    }


def test_erasure_removes_customer_name_from_all_files(spark, shop, tmp_path):
    record = (
        1,
        "K1",
        "Adeline",
        "Quill",
        "M",
        "F",
        date(2021, 6, 1),
        january_timestamp(2),
    )
    create_dataframe(spark, Feed.CUSTOMERS.delivery_schema, [record]).write.parquet(
        str(tmp_path / "records")
    )
    assert shop.run("merge", Feed.CUSTOMERS, tmp_path / "records") == 0
    assert shop.run("erase", "2024-06-01") == shop.run("erase", "2024-06-01") == 0

    file_contents = str(
        [
            pq.read_table(file).to_pylist()
            for file in (tmp_path / "tables").rglob("*.parquet")
        ]
    )
    assert "Quill" not in file_contents and "Reed" in file_contents
    assert shop.sales() == to_multiset([(*SALES[0][:4], None, *SALES[0][5:]), SALES[1]])


def test_resume_requires_incomplete_refresh_with_same_inputs():
    paths = {"feed": "here"}
    progress = refresh.Progress(
        RUN_TIME.isoformat(), paths, [refresh.Step.BRONZE_TABLES]
    )

    assert progress.can_resume(paths, RUN_TIME) and progress.can_resume(paths, None)
    assert not progress.can_resume({"feed": "elsewhere"}, RUN_TIME)
    assert not progress.can_resume(paths, january_timestamp(2))
    assert not refresh.Progress(
        RUN_TIME.isoformat(), paths, [], complete=True
    ).can_resume(paths, RUN_TIME)


def test_refresh_rejects_incomplete_upstream_layer(shop):
    refresh.Progress(RUN_TIME.isoformat(), {}, [refresh.Step.BRONZE_TABLES]).save(
        shop.store
    )
    with pytest.raises(RuntimeError, match="did not finish the silver tables"):
        shop.run("refresh", "--from", "gold")


def test_strict_refresh_fails_until_merge_fixes_orphan_row(shop, deliveries):
    assert shop.run("refresh", "--from", "gold", "--strict", "--samples") == 1
    assert (
        json.loads(shop.store.read(AUDIT, "gold_samples").first().offending_row)[
            "order_number"
        ]
        == "B"
    )
    assert shop.run("merge", Feed.SALES, deliveries) == 0
    assert shop.run("refresh", "--from", "gold", "--strict") == 0
    assert shop.sales() == to_multiset(
        [SALES[0], ("B", date(2024, 1, 10), 20, 10.0, "Ben", "Male", None, "Tent II")]
    )


def test_check_sets_exit_code_and_prints_offending_rows(refreshed, capsys):
    assert refreshed.run("check", "silver") == 0
    assert refreshed.run("check", "gold") == 1
    assert '"order_number":"B"' in capsys.readouterr().out


def test_check_writes_full_results_to_output_path(spark, refreshed, tmp_path):
    assert refreshed.run("check", "silver", "--output", tmp_path) == 0
    assert to_multiset(spark.read.parquet(str(tmp_path / "profiles"))) == to_multiset(
        refreshed.store.read(AUDIT, "silver_profiles")
    )


def test_preview_shows_every_table_in_layer(refreshed, capsys):
    assert refreshed.run("preview", "bronze") == 0
    stdout = capsys.readouterr().out
    assert all(f"bronze.{feed}" in stdout for feed in Feed) and "NASK2" in stdout


def test_deterministic_preview_lists_first_sorted_rows_of_every_table(spark, refreshed):
    rows = {
        row[:3]: json.loads(row.content)
        for row in warehouse_preview(spark, refreshed.folder / "tables").collect()
    }

    assert len({key[:2] for key in rows}) == 15
    assert [
        rows[BRONZE, Feed.CUSTOMERS, row_no]["cst_firstname"] for row_no in (1, 2, 3)
    ] == ["Ada", "Old", " Ben "]


def test_jobs_run_on_stored_warehouse(spark, refreshed, tmp_path):
    assert (
        refreshed.run(
            "run",
            "sales_by_market",
            refreshed.folder / "tables",
            "--output",
            tmp_path / "report",
        )
        == 0
    )
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert to_multiset(report_df) == to_multiset(
        [("Germany", "Shelter", 1, 1, 20), (None, None, 1, 1, 30)]
    )


def test_streams_stop_after_processing_available_data(
    spark, landing, tmp_path, deliveries
):
    harness = PipelineHarness(spark, landing, tmp_path)
    assert (
        harness.run("ingest", Feed.LOCATIONS)
        == harness.run("ingest", Feed.LOCATIONS)
        == 0
    )
    assert harness.run("stream", "daily_sales", deliveries) == 0

    assert to_multiset(
        harness.store.read(BRONZE, Feed.LOCATIONS).select("cid", "cntry")
    ) == to_multiset([("K-1", "DE")])
    assert to_multiset(harness.store.read(GOLD, DAILY_SALES)) == to_multiset(
        [(date(2024, 1, 10), 1, 1, 2, 20)]
    )


def test_database_works_as_warehouse_store_or_publish_target(
    spark, refreshed, tmp_path
):
    settings = JdbcSettings.embedded(spark)
    with configured(
        spark,
        {
            "spark.starloom.jdbc.url": settings.url,
            "spark.starloom.jdbc.connections": "2",
        },
    ):
        harness = PipelineHarness(spark, refreshed.landing, tmp_path, kind="database")
        assert harness.run("refresh") == 0
        assert harness.sales() == to_multiset(SALES)
        assert refreshed.run("publish") == 0
    assert to_multiset(
        JdbcStore(spark, settings).read(GOLD, FACT_SALES)
    ) == to_multiset(refreshed.store.read(GOLD, FACT_SALES))


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ('[storage]\nkind = "tape"', "storage.kind"),
        ("", "storage.location"),
        ('[storage]\nlocation = "x"', "feeds"),
    ],
)
def test_config_error_names_missing_or_invalid_key(tmp_path, content, complaint):
    (tmp_path / "warehouse.toml").write_text(content)
    with pytest.raises(ConfigError, match=complaint):
        WarehouseConfig.read(tmp_path / "warehouse.toml")


def test_refresh_requires_all_six_feeds(store):
    with pytest.raises(ValueError, match="exactly one source"):
        refresh.refresh_warehouse(store, [])
