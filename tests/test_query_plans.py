"""Test the query plans over the sales table, which determine job cost at scale."""

from __future__ import annotations

import re

import pytest

from starloom.jobs import JOBS
from starloom.plans import gold
from starloom.plans.warehouse import Export
from starloom.quality.quarantine import validate_sales
from starloom.quality.suites import silver_suite
from starloom.sources.feeds import Feed
from tests.support import (
    LARGE_TABLE_SETTINGS,
    to_multiset,
    configured,
    get_query_plan,
    sample_export_path,
)

JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture(scope="module")
def export(spark):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield Export(spark, sample_export_path("sf0.001"))


def count_shuffles(df):
    return len(re.findall(r"- Exchange ", get_query_plan(df)))


def get_max_method_size(df):
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")))
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        ("dq_sales_dates", 0),
        ("sales_repair_audit", 1),
        ("shipping_performance", 2),
        ("open_order_backlog", 3),
    ],
)
def test_jobs_have_expected_shuffle_count_and_stay_within_jit_limit(
    spark, export, job, expected
):
    result_df = JOBS[job](spark, export.folder)
    assert count_shuffles(result_df) == expected
    assert get_max_method_size(result_df) <= JIT_METHOD_SIZE_LIMIT


def test_sales_validation_does_not_shuffle(export):
    validated_df = validate_sales(
        export.raw(Feed.SALES),
        export.silver(Feed.CUSTOMERS),
        export.silver(Feed.PRODUCTS),
    )
    assert count_shuffles(validated_df) == 0
    assert get_max_method_size(validated_df) <= JIT_METHOD_SIZE_LIMIT


@pytest.mark.parametrize(
    ("job", "expected"), [("dq_fact_orphans", 0), ("sales_layer_reconciliation", 1)]
)
def test_fact_checks_avoid_joins_when_broadcast_is_disabled(
    spark, export, job, expected
):
    with configured(spark, LARGE_TABLE_SETTINGS):
        result_df = JOBS[job](spark, export.folder)
        assert count_shuffles(result_df) == expected and "Join" not in get_query_plan(
            result_df
        )


def test_wide_sales_without_broadcast_shuffles_sales_twice_and_pushes_down_filter(
    spark, export
):
    with configured(
        spark, LARGE_TABLE_SETTINGS | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        order_df = export.wide_sales().filter("order_number = 'SO1'")
        # Each of the two joins also shuffles its dimension.
        assert count_shuffles(
            order_df
        ) == 4 and "EqualTo(sls_ord_num,SO1)" in get_query_plan(order_df)


def test_report_input_matches_star_schema_without_generating_surrogate_keys(
    spark, odd_export, monkeypatch
):
    wide_df = Export(spark, odd_export).wide_sales()
    monkeypatch.delattr(gold, "number_rows")
    narrow_df = Export(spark, odd_export).sales_with("country", "product_number")
    assert to_multiset(narrow_df) == to_multiset(wide_df.select(narrow_df.columns))


def test_silver_report_scans_sales_once(export):
    assert (
        get_query_plan(silver_suite(export.silver, export.today).report()).count(
            "FileScan parquet [sls_"
        )
        == 1
    )


def test_quality_check_uses_column_pruning_and_predicate_pushdown(spark, export):
    plan = get_query_plan(JOBS["dq_product_spaces"](spark, export.folder))
    assert (
        "ReadSchema: struct<prd_nm:string>" in plan
        and "StringStartsWith(prd_nm" in plan
        and "Window" not in plan
    )


@pytest.mark.parametrize("job", ["catalog_publish_star", "gold_layer_build"])
def test_star_schema_is_built_from_materialised_silver_customers(
    spark, export, monkeypatch, job
):
    captured_dfs = []
    monkeypatch.setattr(
        gold,
        "build_gold",
        lambda _, silver: captured_dfs.append(silver(Feed.CUSTOMERS)),
    )
    monkeypatch.setattr(gold, "wide_sales", lambda _: None)
    JOBS[job](spark, export.folder)

    assert [count_shuffles(customers_df) for customers_df in captured_dfs] == [0]
    assert to_multiset(captured_dfs[0]) == to_multiset(export.silver(Feed.CUSTOMERS))
