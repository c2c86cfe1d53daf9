"""Test that recommendations are the exact top N of all products and that individual candidates are not shuffled."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import pytest

from starloom.models import recommendations
from starloom.operators.latest import top_per_key
from tests.support import create_dataframe, get_query_plan

ORDER_HISTORY_SCHEMA = "customer_id long, sls_ord_num string, sls_prd_key string"


def compute_expected_recommendations(orders, top_n):
    products_by_customer = defaultdict(set)
    for customer_id, products in orders:
        products_by_customer[customer_id].update(products)
    customer_counts = Counter(
        product for products in products_by_customer.values() for product in products
    )
    order_counts = Counter(product for _, products in orders for product in products)
    pair_counts = Counter(
        pair for _, products in orders for pair in permutations(products, 2)
    )
    rule_confidence = {
        pair: count / (order_counts[pair[0]] + 5)
        for pair, count in pair_counts.items()
        if count >= 3
    }
    for customer_id, purchased in products_by_customer.items():
        scores = {
            product: round(
                sum(
                    rule_confidence.get((antecedent, product), 0)
                    for antecedent in purchased
                )
                + customer_counts[product] / customer_counts.total(),
                12,
            )
            for product in customer_counts.keys() - purchased
        }
        for rank, product in enumerate(
            sorted(scores, key=lambda product: (-scores[product], product))[:top_n], 1
        ):
            yield (customer_id, rank, product), scores[product]


def test_candidates_are_scored_within_customer_partition(
    spark, as_if_large, monkeypatch
):
    rng, plans = Random(1), []
    orders = [
        (rng.randrange(70), rng.sample("abcdefghijklmn", rng.randint(1, 4)))
        for _ in range(120)
    ]
    rows = [
        (customer_id, str(order_id), product)
        for order_id, (customer_id, products) in enumerate(orders)
        for product in products
    ]

    def capture_plan_and_rank(scored_df, *args):
        plans.append(get_query_plan(scored_df))
        return top_per_key(scored_df, *args)

    monkeypatch.setattr(recommendations, "top_per_key", capture_plan_and_rank)
    monkeypatch.setattr(recommendations, "PACK_SIZE", 3, raising=False)
    actual = recommendations.recommend(
        create_dataframe(spark, ORDER_HISTORY_SCHEMA, rows), offers=5
    ).collect()

    assert {tuple(key): score for *key, score in actual} == pytest.approx(
        dict(compute_expected_recommendations(orders, 5)), abs=1e-11
    )
    assert plans[0].index("Generate") < plans[0].index("Exchange")


def test_empty_history_returns_no_recommendations(spark):
    assert recommendations.recommend(
        create_dataframe(spark, ORDER_HISTORY_SCHEMA, [])
    ).isEmpty()
