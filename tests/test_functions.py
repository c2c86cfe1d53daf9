"""Unit tests for the column expressions used in cleansing."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from starloom.functions.amounts import is_inconsistent, repair_amount, repair_price
from starloom.functions.dates import (
    as_utc,
    completed_years,
    date_from_number,
    null_after,
)
from starloom.functions.text import (
    coalesce_known,
    has_content,
    is_padded,
    remove_separators,
    strip_prefix,
)
from starloom.plans.silver import DECODERS, category_id, product_number
from tests.support import RUN_TIME, to_multiset, configured, create_dataframe

# Raw amount, quantity and price; the repaired amount and price; and whether they are still inconsistent.
SALES_REPAIR_CASES = [
    (20, 2, 10, 20, 10.0, False),
    (None, 2, 10, 20, 10.0, False),
    (-5, 2, 10, 20, 10.0, False),
    (25, 2, 10, 20, 10.0, False),
    (25, 2, -10, 20, 10.0, False),
    (25, 2, None, 25, 12.5, False),
    (20, 2, 0, 0, 0.0, True),
    (None, 2, None, None, None, True),
    (-5, 2, None, None, None, True),
    (20, 0, None, 20, None, True),
    (20, 0, 10, 0, 10.0, True),
    (20, None, 10, 20, 10.0, True),
    (20, -2, 10, -20, 10.0, True),
    (1, 49, None, 1, 1 / 49, True),
    (20, 70_000, 70_000, None, 70_000.0, True),
    (20, 1, -(2**31), None, None, True),
    (20, -1, -(2**31), -(2**31), 2.0**31, True),
]
CODE_LABEL_CASES = {
    "cst_marital_status": {
        " s ": "Single",
        "M": "Married",
        "Single": "n/a",
        "S\t": "n/a",
        None: "n/a",
    },
    "cst_gndr": {"f": "Female", "M ": "Male", "Male": "n/a", "": "n/a", None: "n/a"},
    "prd_line": {
        "M": "Mountain",
        "R ": "Road",
        "t": "Touring",
        "s": "Other Sales",
        "X": "n/a",
        None: "n/a",
    },
    "gen": {
        "female ": "Female",
        "F": "Female",
        "m": "Male",
        "MALE": "Male",
        " ": "n/a",
        None: "n/a",
    },
    "cntry": {
        "USA ": "United States",
        "US": "United States",
        "DE": "Germany",
        "de": "de",
        " ": "n/a",
        None: "n/a",
    },
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_sql_mode(request, spark):
    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def evaluate_expression(spark, column_func, values, data_type="string"):
    df = create_dataframe(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", column_func(col("value"))).collect())


def parse_yyyymmdd(number):
    try:
        return (
            date(number // 10_000, number // 100 % 100, number % 100)
            if len(str(number)) == 8
            else None
        )
    except ValueError:
        return None


@pytest.mark.parametrize("column", CODE_LABEL_CASES)
def test_maps_codes_to_labels(spark, column):
    assert (
        evaluate_expression(spark, DECODERS[column], CODE_LABEL_CASES[column])
        == CODE_LABEL_CASES[column]
    )


def test_amount_is_repaired_before_price(spark, either_sql_mode):
    raw_df = create_dataframe(
        spark,
        "amount int, quantity int, price int",
        [case[:3] for case in SALES_REPAIR_CASES],
    )
    amount = repair_amount(raw_df.amount, raw_df.quantity, raw_df.price)
    price = repair_price(amount, raw_df.quantity, raw_df.price)
    assert to_multiset(
        raw_df.select(
            "*", amount, price, is_inconsistent(amount, raw_df.quantity, price)
        )
    ) == to_multiset(SALES_REPAIR_CASES)


def test_tolerance_allows_rounding_error_in_derived_prices(spark):
    flagged = evaluate_expression(
        spark,
        lambda price: is_inconsistent(lit(1), lit(49), price, 1e-9),
        [1 / 49, 0.03],
        "double",
    )
    assert flagged == {1 / 49: False, 0.03: True}


def test_date_from_number_parses_only_valid_yyyymmdd(spark, either_sql_mode):
    numbers = [
        year * 10_000 + month_day
        for year in (999, 1000, 1582, 1900, 2024, 9999)
        for month_day in range(1400)
    ]
    numbers += [
        0,
        5489,
        2023011,
        -2023011,
        -20230101,
        99999999,
        100000101,
        2**31 - 1,
        -(2**31),
    ]
    expected = {number: parse_yyyymmdd(number) for number in numbers} | {None: None}
    assert evaluate_expression(spark, date_from_number, expected, "int") == expected


def test_product_keys_split_into_category_and_number(spark):
    keys = ["AB-CD-X-1", "AB", "AB-CD-" + "x" * 101, None]
    assert list(evaluate_expression(spark, category_id, keys).values()) == [
        "AB_CD",
        "AB",
        "AB_CD",
        None,
    ]
    assert list(evaluate_expression(spark, product_number, keys).values()) == [
        "X-1",
        "",
        "x" * 100,
        None,
    ]


def test_strip_prefix_removes_exact_match_once(spark):
    expected = {
        "NASK1": "K1",
        "NASNAS1": "NAS1",
        "nasK1": "nasK1",
        " NASK": " NASK",
        "NAS": "",
        "NAS123456": "12345",
    }
    assert (
        evaluate_expression(spark, lambda key: strip_prefix(key, "NAS", 5), expected)
        == expected
    )


def test_removes_only_listed_separators(spark):
    expected = {"K-0-1": "K01", "K–1 ": "K–1 ", "-": "", None: None}
    assert (
        evaluate_expression(spark, lambda key: remove_separators(key, "-"), expected)
        == expected
    )


def test_is_padded_detects_only_ascii_spaces(spark):
    expected = {
        " a": True,
        "a ": True,
        " ": True,
        "a b": False,
        "\ta ": False,
        "": False,
        None: None,
    }
    assert evaluate_expression(spark, is_padded, expected) == expected


def test_has_content_ignores_control_characters(spark):
    expected = {"": False, " \t\x00": False, " ": True, ",": True}
    assert evaluate_expression(spark, has_content, expected) == expected


def test_coalesce_known_returns_first_known_value(spark):
    cases = [
        ("Male", "Female", "Male"),
        ("n/a", "Female", "Female"),
        ("n/a", None, "n/a"),
        (None, "n/a", "n/a"),
    ]
    df = create_dataframe(spark, "crm string, erp string", [case[:2] for case in cases])
    assert to_multiset(df.select("*", coalesce_known(df.crm, df.erp))) == to_multiset(
        cases
    )


def test_only_future_dates_are_set_to_null(spark):
    today = date(2025, 1, 1)
    expected = {
        today: today,
        date(2025, 1, 2): None,
        date(1700, 1, 1): date(1700, 1, 1),
        None: None,
    }
    assert (
        evaluate_expression(
            spark, lambda date_col: null_after(date_col, today), expected, "date"
        )
        == expected
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    expected = {
        date(2010, 2, 28): 9,
        date(2010, 3, 1): 10,
        date(2020, 2, 28): 19,
        date(2020, 2, 29): 20,
    }
    assert (
        evaluate_expression(
            spark,
            lambda as_of_date: completed_years(lit(date(2000, 2, 29)), as_of_date),
            expected,
            "date",
        )
        == expected
    )


def test_run_times_are_converted_to_utc():
    assert as_utc(datetime(2025, 1, 1)) == RUN_TIME
    assert (
        as_utc(datetime(2024, 12, 31, 19, tzinfo=timezone(timedelta(hours=-5)))).date()
        == RUN_TIME.date()
    )
