"""Tests that estimates and samples stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from math import sqrt

import pytest

from starloom.definitions import load_statement
from starloom.operators.sampling import sample_by_key
from starloom.quality.queries import dq_violation_samples, sales_audit_sample
from starloom.reports.customers import (
    estimate_buyers_per_period,
    daily_buyer_sketches,
    rfm_scores,
)
from starloom.reports.queries import (
    approx_distinct_buyers,
    approx_order_value_quantiles,
)
from tests.support import (
    to_multiset,
    create_dataframe,
    sample_export_path,
    query_export,
)


def test_buyer_estimates_are_within_five_percent(spark):
    export_dir = sample_export_path("sf0.1")
    exact_counts = {
        row[:3]: row[3]
        for row in query_export(export_dir, load_statement("exact_distinct_buyers"))
    }
    estimated_counts = {
        row[:3]: row[3] for row in approx_distinct_buyers(spark, export_dir).collect()
    }

    assert estimated_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_buyer_estimates_are_independent_of_row_order_and_duplicates(spark):
    def estimate_buyers(df, num_partitions):
        return to_multiset(
            estimate_buyers_per_period(
                daily_buyer_sketches(df).repartition(num_partitions)
            ).drop("line_count")
        )

    sales_df = spark.range(40_000).selectExpr(
        "id AS sls_cust_id", "DATE '2024-01-25' + int(log2(id + 1)) AS sls_order_dt"
    )
    assert estimate_buyers(sales_df, 1) == estimate_buyers(
        sales_df.union(sales_df).repartition(5), 3
    )


def test_order_value_quantiles_are_within_rank_error_bound(spark):
    export_dir = sample_export_path("sf0.1")
    amounts_query = "SELECT year(order_date), list_sort(list(sales_amount)) FROM ${order_fact} GROUP BY ALL"
    amounts_by_year = dict(query_export(export_dir, amounts_query))
    estimates = approx_order_value_quantiles(spark, export_dir).collect()

    assert to_multiset(row[:2] for row in estimates) == to_multiset(
        (year, percentile)
        for year in amounts_by_year
        for percentile in (25, 50, 75, 90, 99)
    )
    for year, percentile, order_count, amount in estimates:
        min_rank = bisect_left(amounts_by_year[year], amount) + 1
        max_rank = bisect_right(amounts_by_year[year], amount)
        tolerance = order_count / 1000 + 1
        assert order_count == len(amounts_by_year[year]) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= percentile * order_count / 100
            <= max_rank + tolerance
        )


def test_audit_sample_contains_all_lines_for_five_percent_of_orders(spark):
    export_dir = sample_export_path("sf0.01")
    sales_rows = query_export(
        export_dir, "SELECT * EXCLUDE dwh_create_date FROM ${silver_sales}"
    )
    sample = to_multiset(sales_audit_sample(spark, export_dir))
    sampled_orders = {row[0] for row in sample}
    order_count = len({row[0] for row in sales_rows})

    assert sample == to_multiset(row for row in sales_rows if row[0] in sampled_orders)
    assert abs(len(sampled_orders) - order_count / 20) <= 1.1 * sqrt(order_count)


def test_keys_are_sampled_independently(spark):
    small_sample_df, large_sample_df = (
        sample_by_key(spark.range(size), "id", 0.3, seed=7) for size in (100, 1000)
    )
    assert (
        to_multiset(small_sample_df)
        == to_multiset(large_sample_df.filter("id < 100"))
        != to_multiset(sample_by_key(spark.range(100), "id", 0.3, seed=8))
    )


def test_violation_samples_match_report(spark, odd_export):
    failed_checks = query_export(
        odd_export, "SELECT * EXCLUDE passed FROM ${dq_report} WHERE NOT passed"
    )
    expected = [
        (layer, name, sample_no, count)
        for layer, name, count in failed_checks
        for sample_no in range(1, min(count, 20) + 1)
    ]
    assert to_multiset(
        dq_violation_samples(spark, odd_export).drop("offending_row")
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "values",
    [[], [7], [1, 2], [3, 3, 3, 3, 3, 3, 9], [-5, 0, 0, 1, 2, 3, 4, 4, 4, 8, 9]],
)
def test_rfm_scores_match_exact_rank_quintiles(spark, as_if_large, values):
    metrics_df = create_dataframe(
        spark,
        "recency_days int, order_count long, sales_amount long",
        [(-v, v, v) for v in values],
    )
    expected_scores = [
        1 + 5 * sum(other < value for other in values) // len(values)
        for value in values
    ]
    assert to_multiset(rfm_scores(metrics_df)) == to_multiset(
        (-v, v, v, score, score, score) for v, score in zip(values, expected_scores)
    )
