"""Tests for data quality checks. Each check needs both a passing and a failing case."""

from __future__ import annotations

import json
from datetime import date

from starloom.operators.profiling import profile_columns, find_frequent_values
from starloom.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from starloom.plans.silver import cleanse_sales
from starloom.quality.keys import fact_key_coverage, find_duplicate_dimension_keys
from starloom.quality.suites import gold_suite, silver_suite
from starloom.sources.feeds import Feed
from tests.support import to_multiset, create_dataframe, make_sales_row

TODAY = date(2025, 1, 1)


def make_silver_reader(spark, rows_by_feed):
    tables = {
        feed: create_dataframe(spark, feed.schema, rows_by_feed.get(feed, []))
        for feed in Feed
    }
    return (tables | {Feed.SALES: cleanse_sales(tables[Feed.SALES])}).get


def faulty_silver(spark):
    earlier_date = date(2020, 1, 1)
    later_date = date(2020, 1, 2)
    rows_by_feed = {
        Feed.CUSTOMERS: [
            (*ids, *[None] * 5)
            for ids in [(1, "K "), (1, "K "), (1, "\tK"), (None, None), (2, "")]
        ],
        Feed.PRODUCTS: [
            (None, "a", " ", -1, None, later_date, earlier_date),
            (1, "a", "x y", None, None, later_date, later_date),
            (2, "a", None, 0, None, None, earlier_date),
        ],
        Feed.SALES: [
            make_sales_row("A", ship_dt=20240109, due_dt=20240109),
            make_sales_row("B", ship_dt=None, due_dt=20240109),
            make_sales_row("C", ship_dt=20240110, due_dt=None),
            *[make_sales_row("D", sales=None, quantity=None, price=None)] * 2,
            *(make_sales_row("E", quantity=-count) for count in range(25)),
        ],
        Feed.DEMOGRAPHICS: [
            ("K", birthdate, None)
            for birthdate in (
                *[date(1923, 12, 31)] * 2,
                date(1924, 1, 1),
                TODAY,
                date(2025, 1, 2),
                None,
            )
        ],
        Feed.CATEGORIES: [("a", None, " b", "c "), (" a", "b", "c", "d")],
    }
    return silver_suite(make_silver_reader(spark, rows_by_feed), TODAY)


def invalid_star_schema(spark):
    fact_keys = [(1, 1), (1, 99), (1, 99), (None, 2), (9, None)]
    return {
        DIM_CUSTOMERS: create_dataframe(
            spark, "customer_key long", [(1,), (1,), (2,), (None,)]
        ),
        DIM_PRODUCTS: create_dataframe(
            spark, "product_key long", [(1,), (None,), (None,), (3,), (3,)]
        ),
        FACT_SALES: create_dataframe(
            spark, "product_key long, customer_key long", fact_keys
        ),
    }.get


def test_empty_tables_pass_all_ten_silver_checks(spark):
    report_df = silver_suite(make_silver_reader(spark, {}), TODAY).report()
    assert to_multiset(report_df.drop("check_name")) == to_multiset(
        [("silver", 0, True)] * 10
    )


def test_silver_checks_report_expected_violation_counts(spark):
    failed_df = faulty_silver(spark).report().filter("NOT passed")
    assert dict(failed_df.select("check_name", "violations").collect()) == {
        "customer_id": 2,
        "customer_spaces": 2,
        "product_id": 1,
        "product_spaces": 1,
        "product_cost": 2,
        "product_dates": 1,
        "sales_dates": 2,
        "sales_amounts": 26,
        "birthdates": 2,
        "category_spaces": 1,
    }


def test_samples_contain_first_twenty_violations_and_preserve_whitespace(spark):
    samples_by_check, violation_counts = {}, {}
    for sample in faulty_silver(spark).samples().collect():
        samples_by_check.setdefault(sample.check_name, {})[sample.sample_no] = (
            json.loads(sample.offending_row)
        )
        violation_counts[sample.check_name] = sample.violations

    assert len(samples_by_check) == 10
    assert all(
        sorted(samples_by_check[name]) == list(range(1, min(count, 20) + 1))
        for name, count in violation_counts.items()
    )
    assert samples_by_check["customer_spaces"] == {
        1: {"cst_key": "K "},
        2: {"cst_key": "K "},
    }
    amounts = [
        samples_by_check["sales_amounts"][sample_no].get("sls_sales")
        for sample_no in range(1, 21)
    ]
    assert amounts == [None, *range(-240, -50, 10)]


def test_gold_checks_detect_duplicate_null_and_orphan_keys(spark):
    suite = gold_suite(invalid_star_schema(spark))
    assert to_multiset(suite.report().drop("layer")) == to_multiset(
        [
            ("customer_key", 1, False),
            ("product_key", 2, False),
            ("fact_orphans", 4, False),
        ]
    )
    assert to_multiset(suite.violations("fact_orphans")) == to_multiset(
        [(1, 99), (1, 99), (None, 2), (9, None)]
    )


def test_duplicate_dimension_keys_are_listed_per_warehouse_state(spark):
    assert to_multiset(
        find_duplicate_dimension_keys({"now": invalid_star_schema(spark)})
    ) == to_multiset(
        [
            ("now", DIM_CUSTOMERS, 1, 2),
            ("now", DIM_PRODUCTS, None, 2),
            ("now", DIM_PRODUCTS, 3, 2),
        ]
    )


def test_key_coverage_distinguishes_null_and_orphan_keys(spark):
    assert to_multiset(fact_key_coverage(invalid_star_schema(spark))) == to_multiset(
        [("customer_key", 5, 1, 2, 2, 1), ("product_key", 5, 1, 1, 3, 1)]
    )


def test_profile_uses_native_type_ordering_and_includes_empty_tables(spark):
    populated_df = create_dataframe(
        spark, "n int, t string", [(9, " a"), (10, None), (-1, " a")]
    )
    empty_df = create_dataframe(spark, "d date", [])
    assert to_multiset(
        profile_columns({"some": populated_df, "none": empty_df})
    ) == to_multiset(
        [
            ("some", "n", 3, 0, 3, 0, "-1", "10", 2),
            ("some", "t", 3, 1, 1, 2, " a", " a", 2),
            ("none", "d", 0, 0, 0, 0, None, None, None),
        ]
    )


def test_frequent_value_threshold_is_inclusive(spark):
    df = spark.range(10_000, numPartitions=7).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 100 = 1 AND id > 1 THEN -2 WHEN id % 100 > 4 THEN id END AS key"
    )
    assert to_multiset(find_frequent_values(df, ["key"], 1)) == to_multiset(
        [("key", "-1", 100, 10_000)]
    )
