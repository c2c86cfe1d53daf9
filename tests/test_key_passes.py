"""Tests that lookups and foreign key checks minimise scans of the fact table's keys."""

from __future__ import annotations

import pytest

from starloom.operators import lookup
from starloom.operators.lookup import (
    estimated_bytes,
    flag_orphan_keys,
    lookup_with_partial_broadcast,
)
from starloom.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from starloom.quality.suites import FACT_FOREIGN_KEY_CHECK
from starloom.sources.scratch import materialise
from tests.support import to_multiset, configured, create_dataframe
from tests.test_lookup import get_max_partition_share


def test_foreign_key_check_skips_fact_key_scan_for_contiguous_dimension_keys(
    spark, monkeypatch
):
    orphan_rows = [(0, 1), (1, 4), (1, 4), (None, 2), (2, None), (None, None)]
    star_tables = {
        DIM_CUSTOMERS: create_dataframe(
            spark, "customer_key long", [(1,), (2,), (2,), (3,), (None,)]
        ),
        DIM_PRODUCTS: create_dataframe(spark, "product_key long", [(1,), (2,)]),
        FACT_SALES: create_dataframe(
            spark, "product_key long, customer_key long", [(1, 1), (2, 3), *orphan_rows]
        ),
    }
    monkeypatch.delattr(lookup, "_absent_values")

    assert to_multiset(
        FACT_FOREIGN_KEY_CHECK.violations(star_tables.get)
    ) == to_multiset(orphan_rows)


@pytest.mark.parametrize(
    ("kind", "listed", "used"),
    [
        ("long", [1, 3, 3], [1, 2, 3, None]),
        ("long", [1, 3, None], [2, 2, 3]),
        ("long", [-(2**63), 2**63 - 1], [0, 2**63 - 1]),
        ("long", [], [1, None]),
        ("double", [1, 2], [1.0, 1.5]),
    ],
    ids=["gap and repeat", "gap and null", "far apart", "empty parent", "fractions"],
)
def test_flags_orphan_keys_within_parent_key_range(spark, kind, listed, used):
    child_df = create_dataframe(spark, f"key {kind}", zip(used))
    parent_df = create_dataframe(spark, "id long", zip(listed))
    flagged_df = flag_orphan_keys(child_df, {"key": parent_df}, numbered=True)

    assert to_multiset(flagged_df) == to_multiset(
        (key, key is None or key not in listed) for key in used
    )


def test_partial_broadcast_samples_fact_once_to_rank_products_and_salt_hot_customer(
    spark, as_if_large, monkeypatch
):
    key_exprs = (
        "nullif(if(id % 2 = 0, id, id % 10), 1) AS product",
        "if(id % 3 = 0, nullif(id, 3), 7) AS customer",
    )
    fact_df = materialise(spark.range(24_000, numPartitions=2).selectExpr(*key_exprs))
    ids_df = spark.range(4000, numPartitions=1)
    dimensions = {
        key: materialise(
            ids_df.selectExpr(f"id % 3995 AS {key}", f"md5(string(id)) AS {key}_name")
        )
        for key in ("product", "customer")
    }
    expected_df = fact_df.join(dimensions["product"], "product", "left").join(
        dimensions["customer"], "customer", "left"
    )
    sample_reads_fact = []
    original_sample = type(fact_df).sample

    def spy_sample(df, **options):
        sample_reads_fact.append(set(fact_df.inputFiles()) <= set(df.inputFiles()))
        return original_sample(df, **options)

    monkeypatch.setattr(type(fact_df), "sample", spy_sample)
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": str(
                estimated_bytes(dimensions["product"]) // 3
            )
        },
    ):
        joined_df = lookup_with_partial_broadcast(
            fact_df, dimensions, "product", few_matches=True
        )

        assert sample_reads_fact == [True, False, False]
        assert to_multiset(joined_df.select(expected_df.columns)) == to_multiset(
            expected_df
        )
        # The hot customer's best sellers are a third of all rows and would land in one partition without salting.
        assert get_max_partition_share(joined_df) < 1 / 4
