"""Test CSV I/O, the Parquet, catalog and JDBC table stores, and scratch storage."""

from __future__ import annotations

import re
from datetime import date
from itertools import product
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id

from starloom.plans.warehouse import LINE_SCHEMA
from starloom.quality.feed_files import find_malformed_lines
from starloom.sources import scratch, stores
from starloom.sources.csv_files import CsvSource, export_feed, restore_files
from starloom.sources.feeds import Feed
from starloom.sources.files import SharedPath
from starloom.sources.jdbc import SLICE, JdbcSettings, JdbcStore
from starloom.sources.stores import BRONZE, SILVER, CatalogStore, ParquetStore
from starloom.streaming import jobs, runner
from tests.support import RUN_TIME, to_multiset, configured, create_dataframe

SCHEMA = "id long, quantity int, price double, name string, day date, loaded timestamp"
ROWS = [
    (None,) * 6,
    (2**63 - 1, 2**31 - 1, 1 / 49, "", date(9999, 12, 31), RUN_TIME),
    (-(2**63), -(2**31), -1e300, " Ünï 🙂 ", date(1000, 1, 1), RUN_TIME),
    (0, 0, 0.0, "long " * 10_000, date(2024, 2, 29), RUN_TIME),
    *((7, i, 1.0, "a", None, None) for i in range(-50, 50)),
]


@pytest.fixture(scope="module")
def database(spark):
    return JdbcStore(spark, JdbcSettings.embedded(spark))


@pytest.fixture(params=["parquet", "catalog", "database"])
def any_store(request, spark, tmp_path):
    if request.param == "catalog":
        return CatalogStore(spark, str(tmp_path), prefix=f"test_{uuid4().hex}_")
    return request.getfixturevalue(
        "database" if request.param == "database" else "store"
    )


def test_csv_read_maps_columns_by_position_and_keeps_malformed_rows(spark, tmp_path):
    # These lines are intentionally malformed.
    lines = [
        "GEN,BDATE,CID",
        ' a ,2024-02-29,"x,\\"y\\""',
        "",
        "  ",
        "b,2023-02-30",
        "GEN,BDATE,CID",
        ",,,surplus",
    ]
    (tmp_path / "feed.csv").write_bytes("\r\n".join(lines).encode())
    assert to_multiset(
        CsvSource(Feed.DEMOGRAPHICS, str(tmp_path)).read(spark)
    ) == to_multiset(
        [
            (" a ", date(2024, 2, 29), 'x,"y"'),
            ("b", None, None),
            ("GEN", None, "CID"),
            (None, None, None),
        ]
    )


def test_line_with_many_extra_fields_or_bare_carriage_return_parses_as_one_row(
    spark, store, tmp_path
):
    # These lines are intentionally malformed.
    feed = Feed.LOCATIONS
    lines = [
        "cid,cntry",
        'K1,"Pe,ru"' + "," * 100_000,
        "K2,Pe\rru",
        "K3," + "x" * 30_000,
    ]
    lines_df = create_dataframe(
        spark,
        LINE_SCHEMA,
        [
            (line_no, feed, "a.csv", line_no, line)
            for line_no, line in enumerate(lines, 1)
        ],
    )
    source = restore_files(lines_df, feed, str(tmp_path / "landing"))
    runner.start(jobs.ingest_files(store, source), store, feed).awaitTermination()

    for df in (
        source.read(spark),
        CsvSource(feed, source.path).read(spark),
        store.read(BRONZE, feed),
    ):
        assert to_multiset(df.select(feed.columns)) == to_multiset(
            [("K1", "Pe,ru"), ("K2", "Pe\rru"), ("K3", "x" * 30_000)]
        )
    assert to_multiset(
        find_malformed_lines(lines_df).select("line_no", "reason")
    ) == to_multiset([(2, "too_many_fields")])


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    special_chars = 'a ,"\\\n\r\t#🙂\0\ufeff\u2028'
    values = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(special_chars, repeat=length)
    ]
    rows = [*zip(values, reversed(values)), (None, None), ("cid", "cntry")]
    source = export_feed(
        create_dataframe(spark, Feed.LOCATIONS.schema, [*rows, ("", "")]),
        Feed.LOCATIONS,
        str(tmp_path),
    )
    assert to_multiset(source.read(spark)) == to_multiset([*rows, (None, None)])


def test_csv_export_is_compressed(spark, tmp_path):
    rows = [(f"KD-{i:010}", "Portugal") for i in range(20_000)]
    source = export_feed(
        create_dataframe(spark, Feed.LOCATIONS.schema, rows),
        Feed.LOCATIONS,
        str(tmp_path),
    )
    stored_bytes = sum(
        file.stat().st_size for file in (tmp_path / Feed.LOCATIONS).glob("part-*")
    )
    assert 0 < stored_bytes < sum(len(",".join(row)) for row in rows) / 3
    assert to_multiset(source.read(spark)) == to_multiset(rows)


def test_restore_splits_large_file_into_parts_with_original_header(spark, tmp_path):
    lines = ["CID,COUNTRY", *(f"K{i},Peru" for i in range(24))]
    lines_df = create_dataframe(
        spark,
        LINE_SCHEMA,
        [
            (line_no, Feed.LOCATIONS, "a.csv", line_no, line)
            for line_no, line in enumerate(lines, 1)
        ],
    )
    source = restore_files(lines_df, Feed.LOCATIONS, str(tmp_path), lines_per_file=10)

    assert [path.read_bytes()[:13] for path in tmp_path.rglob("part-*")] == [
        b"CID,COUNTRY\r\n"
    ] * 3
    assert to_multiset(source.read(spark)) == to_multiset(
        line.split(",") for line in lines[1:]
    )


def test_publish_overwrites_table_and_round_trips_all_values(spark, any_store):
    assert not any_store.exists(SILVER, "things")
    any_store.publish(SILVER, "things", spark.range(3))
    stored_df = any_store.publish(
        SILVER, "things", create_dataframe(spark, SCHEMA, ROWS)
    )

    assert any_store.exists(SILVER, "things")
    assert stored_df.dtypes == create_dataframe(spark, SCHEMA, []).dtypes
    assert to_multiset(stored_df) == to_multiset(ROWS)
    assert any_store.preview(SILVER, "things").count() == 5


def test_store_saves_and_loads_state(any_store):
    assert any_store.load_state("progress") == {}
    any_store.save_state("progress", {"finished": ["é"]})
    assert any_store.load_state("progress") == {"finished": ["é"]}


def test_catalog_tables_are_queryable_with_sql(spark, tmp_path):
    CatalogStore(spark, str(tmp_path), prefix="shop_").publish(
        SILVER, "things", spark.range(3)
    )
    assert spark.sql("SELECT sum(id) FROM shop_silver.things").first()[0] == 3


def test_configured_catalog_store_reuses_schema_and_location_across_runs(
    spark, tmp_path
):
    settings = {
        "spark.starloom.catalog.prefix": "nightly_",
        "spark.starloom.catalog.location": str(tmp_path),
    }
    with configured(spark, settings):
        for num_rows in (2, 3):
            CatalogStore.configured(spark).publish(
                SILVER, "things", spark.range(num_rows)
            )
    assert [schema.name for schema in spark.catalog.listDatabases("nightly*")] == [
        "nightly_silver"
    ]
    assert spark.read.parquet(str(tmp_path / "silver/things")).count() == 3


def test_partitioned_jdbc_reads_are_balanced_and_complete(spark, database):
    stored_df = database.publish(
        SILVER, "sliced", create_dataframe(spark, SCHEMA, ROWS)
    )
    partition_sizes = to_multiset(stored_df.select(spark_partition_id())).values()

    assert (
        len(partition_sizes) == database.settings.connections
        and max(partition_sizes) < len(ROWS) / 3
    )
    assert to_multiset(
        database.read_by_range(SILVER, "sliced", "quantity", -10, 10)
    ) == to_multiset(ROWS)


def test_jdbc_read_partitions_on_indexed_column_and_supports_tables_without_it(
    spark, database
):
    stored_df = database.publish(
        SILVER, "indexed", create_dataframe(spark, SCHEMA, ROWS)
    )
    predicates = [
        partition.whereClause()
        for partition in stored_df._jdf.queryExecution().toRdd().partitions()
    ]
    indexes_df = database._read(
        "(SELECT 1 AS n FROM SYS.SYSCONGLOMERATES JOIN SYS.SYSTABLES USING (TABLEID) "
        "WHERE ISINDEX AND TABLENAME = 'INDEXED') listed"
    )
    assert len(predicates) == 4 and all(
        re.match(f'"{SLICE}" [<>]', predicate) for predicate in predicates
    )
    assert indexes_df.count() == 1

    database._transact([f'ALTER TABLE SILVER.INDEXED DROP COLUMN "{SLICE}"'])
    assert to_multiset(database.read(SILVER, "indexed")) == to_multiset(ROWS)


def test_table_swap_rolls_back_on_failure_after_drop(spark, database, monkeypatch):
    database.publish(SILVER, "swapped", spark.range(1))
    statements = database.swap_statements(SILVER, "swapped", replacing=True)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="Syntax error"):
        patch.setattr(
            database, "swap_statements", lambda *_, **__: [*statements[:-1], "OUTAGE"]
        )
        database.replace(SILVER, "swapped", spark.range(5))
    assert to_multiset(database.read(SILVER, "swapped")) == to_multiset([(0,)])


def test_generates_postgresql_swap_statements_and_partition_predicates(spark):
    # The host is a placeholder and is never contacted.
    postgres = JdbcStore(
        spark, JdbcSettings("jdbc:postgresql://db.example/shop", connections=2)
    )
    index_statement, *swap_statements = postgres.swap_statements(
        "Gold", "Fact", replacing=True
    )

    assert re.fullmatch(
        r'CREATE INDEX slices_[0-9a-f]{32} ON gold\.fact_incoming \("load_slice"\)',
        index_statement,
    )
    assert swap_statements == [
        "DROP TABLE gold.fact",
        "ALTER TABLE gold.fact_incoming RENAME TO fact",
    ]
    assert postgres.hash_slices(
        create_dataframe(spark, "id long, name string", []).schema
    ) == [
        f'MOD(ABS(MOD(COALESCE("id", 0), 2) + MOD(COALESCE(HASHTEXT("name"), 0), 2)), 2) = {partition}'
        for partition in (0, 1)
    ]


def test_load_is_retried_when_task_retry_duplicates_rows(spark, database, monkeypatch):
    original_load = database._load
    duplicate_counts = [0, 1]
    monkeypatch.setattr(
        database,
        "_load",
        lambda df, table: original_load(
            df.union(df.limit(duplicate_counts.pop())), table
        ),
    )
    assert to_multiset(
        database.publish(SILVER, "doubled", spark.range(3))
    ) == to_multiset([(0,), (1,), (2,)])


def test_failed_load_leaves_published_table_unchanged(spark, database):
    database.publish(SILVER, "kept", spark.range(1))
    failing_df = spark.range(5).withColumn(
        "id", raise_error("source went away").cast("long")
    )
    with pytest.raises(Exception, match="source went away"):
        database.replace(SILVER, "kept", failing_df)
    assert to_multiset(database.read(SILVER, "kept")) == to_multiset([(0,)])


def test_rejects_sql_injection_in_table_name(database):
    with pytest.raises(ValueError, match="not a plain SQL name"):
        database.read(SILVER, "things; DROP TABLE things")


def test_jdbc_settings_prefer_session_config_over_environment(spark, monkeypatch):
    # The host and credentials are placeholders.
    assert JdbcSettings.configured(spark) is None
    monkeypatch.setenv("STARLOOM_JDBC_USER", "overruled")
    monkeypatch.setenv("STARLOOM_JDBC_PASSWORD", "not-a-real-password")
    session_conf = {
        "url": "jdbc:postgresql://db.example/shop",
        "user": "loader",
        "connections": "3",
    }
    with configured(
        spark,
        {f"spark.starloom.jdbc.{name}": value for name, value in session_conf.items()},
    ):
        settings = JdbcSettings.configured(spark)

    assert settings == JdbcSettings(
        session_conf["url"], "loader", "not-a-real-password", connections=3
    )
    assert "not-a-real-password" not in repr(settings)


@pytest.mark.parametrize("dies_in", ["rows", "manifest"])
def test_failed_rewrite_leaves_table_intact_and_can_be_retried(
    spark, store, monkeypatch, dies_in
):
    store.replace(SILVER, "things", spark.range(3))
    original_overwrite = stores._overwrite

    def fail_during_data_write(df, path, *_):
        original_overwrite(df.limit(1), path)
        raise OSError("storage went away")

    def fail_during_manifest_write(file, text):
        file.write_bytes(text.encode()[:20])
        raise OSError("storage went away")

    def increment_ids():
        store.rewrite(
            SILVER,
            "things",
            store.read(SILVER, "things").withColumn("id", col("id") + 10),
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        if dies_in == "rows":
            patch.setattr(stores, "_overwrite", fail_during_data_write)
        else:
            patch.setattr(SharedPath, "write_text", fail_during_manifest_write)
        increment_ids()
    assert to_multiset(
        ParquetStore(spark, store.location).read(SILVER, "things")
    ) == to_multiset([(0,), (1,), (2,)])
    increment_ids()
    assert to_multiset(store.read(SILVER, "things")) == to_multiset(
        [(10,), (11,), (12,)]
    )


def test_rewrite_clears_or_overwrites_only_specified_partitions(spark, store):
    schema = "name string, part int"
    store.replace(
        SILVER,
        "things",
        create_dataframe(spark, schema, [("a", 1), ("b", 2), ("c", 3), ("d", None)]),
        "part",
    )
    store.rewrite(
        SILVER,
        "things",
        create_dataframe(spark, schema, [("B", 2), ("E", 5)]),
        "part",
        [2, 3, 5, None],
    )
    assert to_multiset(store.read(SILVER, "things")) == to_multiset(
        [("a", 1), ("B", 2), ("E", 5)]
    )


def test_appended_rows_are_preserved_by_rewrite_and_removed_by_replace(spark, store):
    store.replace(SILVER, "things", spark.range(1))
    store.append(SILVER, "things", spark.range(1, 2))
    store.rewrite(SILVER, "things", store.read(SILVER, "things"))
    store.append(SILVER, "things", spark.range(2, 3))

    assert to_multiset(store.read(SILVER, "things")) == to_multiset([(0,), (1,), (2,)])
    assert to_multiset(
        store.publish(SILVER, "things", spark.range(9, 10))
    ) == to_multiset([(9,)])


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    stored_df = scratch.materialise(spark.range(3))
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path for path in stored_df.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.starloom.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.scratch_folder(spark, "step")
