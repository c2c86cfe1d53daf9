"""Tests that models beat naive baselines on held-out data, avoid target leakage and handle insufficient data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starloom.identity.matching import match_accounts
from starloom.identity.queries import probabilistic_customer_match
from starloom.models import (
    anomalies,
    demand,
    imputation,
    queries,
    recommendations,
    repeat_purchase,
    segments,
)
from starloom.operators.components import find_component_roots
from starloom.plans.gold import DIM_PRODUCTS
from starloom.plans.silver import cleanse_sales
from starloom.plans.warehouse import Export
from starloom.sources.feeds import Feed
from tests.support import (
    to_multiset,
    create_dataframe,
    make_sales_row,
    sample_export_path,
    query_export,
)

CUTOFF = date(2024, 7, 1)
MEASURE_SCHEMA = (
    "customer_id long, recency_days int, order_count long, sales_amount long"
)


@pytest.fixture(scope="module")
def export(spark):
    return Export(spark, sample_export_path("sf0.01"))


def create_silver_sales(spark, rows):
    return cleanse_sales(create_dataframe(spark, Feed.SALES.schema, rows))


def compute_roc_auc(scores, labels):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def test_segments_are_compact_and_independent_of_partitioning(spark, export):
    segments_df = queries.customer_segments(spark, export.folder)
    segments_pdf = segments_df.toPandas()
    log_features = np.log1p(
        segments_pdf[list(segments.MEASURES)].clip(lower=0).to_numpy(float)
    )
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    labels = segments_pdf.segment.to_numpy() - 1
    centroids = np.array(
        [scaled_features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)

    assert set(labels) == set(range(5))
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.45 * (scaled_features**2).sum()
    )
    assert to_multiset(
        segments.segment_buyers(segments_df.drop("segment").repartition(3))
    ) == to_multiset(segments_df)


@pytest.mark.parametrize("amounts", [[], [-3, 0], [1, 1, 900]])
def test_small_input_gets_one_segment_per_distinct_feature_vector(spark, amounts):
    measures_df = create_dataframe(
        spark,
        MEASURE_SCHEMA,
        [(customer_id, 5, 1, amount) for customer_id, amount in enumerate(amounts)],
    )
    assignments = {
        (max(row.sales_amount, 0), row.segment)
        for row in segments.segment_buyers(measures_df).collect()
    }
    assert sorted(segment for _, segment in assignments) == list(
        range(1, len({max(amount, 0) for amount in amounts}) + 1)
    )


def test_repeat_purchase_model_beats_baselines_without_target_leakage(spark, export):
    predictions_pdf = (
        queries.repeat_purchase_model(spark, export.folder)
        .toPandas()
        .set_index("customer_id")
    )
    labels = predictions_pdf.bought_again
    history_df = export.silver(Feed.SALES).filter(col("sls_order_dt") < CUTOFF)
    history_predictions_pdf = (
        repeat_purchase.predict_repeat_purchases(history_df, CUTOFF, 184)
        .toPandas()
        .set_index("customer_id")
    )
    ground_truth_sql = """
        SELECT customer_id, max(order_date) FILTER (order_date < '2024-07-01') AS latest,
            bool_or(order_date BETWEEN '2024-07-01' AND '2024-12-31')
        FROM ${dated_purchases} GROUP BY customer_id HAVING latest IS NOT NULL
    """

    assert to_multiset(
        predictions_pdf.drop(columns="probability").itertuples()
    ) == to_multiset(query_export(export.folder, ground_truth_sql))
    assert ((predictions_pdf.probability - labels) ** 2).mean() < labels.var(ddof=0)
    assert compute_roc_auc(predictions_pdf.probability, labels) > compute_roc_auc(
        predictions_pdf.last_order_date, labels
    )
    assert history_predictions_pdf.probability.to_dict() == pytest.approx(
        predictions_pdf.probability.to_dict(), abs=1e-9
    )


def test_repeat_purchase_model_trains_on_six_months_of_history(spark):
    sales_df = (
        Export(spark, sample_export_path("sf0.1"))
        .silver(Feed.SALES)
        .filter("sls_order_dt >= '2024-01-01'")
    )
    predictions_pdf = repeat_purchase.predict_repeat_purchases(
        sales_df, CUTOFF, 184
    ).toPandas()
    labels = predictions_pdf.bought_again

    assert ((predictions_pdf.probability - labels) ** 2).mean() < labels.var(ddof=0)
    assert (
        compute_roc_auc(predictions_pdf.probability, labels)
        > compute_roc_auc(predictions_pdf.last_order_date, labels) - 0.02
    )


def test_repeat_purchase_probability_defaults_to_half_without_training_data(spark):
    sales_df = create_silver_sales(
        spark,
        [
            make_sales_row("A", order_dt=20240630),
            make_sales_row("B", customer=2, order_dt=20240701),
        ],
    )
    assert to_multiset(
        repeat_purchase.predict_repeat_purchases(sales_df, CUTOFF, 184)
    ) == to_multiset([(1, date(2024, 6, 30), False, 0.5)])


def test_forecast_beats_flat_baseline(spark):
    forecast_pdf = queries.category_demand_forecast(
        spark, sample_export_path("sf0.1")
    ).toPandas()
    forecast_error, baseline_error = (
        (forecast_pdf[column] - forecast_pdf.actual_units).abs().sum()
        for column in forecast_pdf.columns[:2:-1]
    )

    assert set(forecast_pdf.groupby("category").forecast_day.nunique()) == {28}
    assert forecast_error < 0.9 * baseline_error


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_sales(
    spark,
):
    forecast_start = date(2024, 12, 4)
    weekly_rows = [
        (
            "steady",
            forecast_start - timedelta(days=days_ago),
            70 if days_ago % 7 == 0 else 7,
        )
        for days_ago in range(1, 1400)
    ]
    edge_case_rows = [
        ("steady", forecast_start, 9999),
        ("new", forecast_start, 5),
        ("old", date(1900, 1, 1), 1),
        ("returns", CUTOFF, -1),
    ]
    edge_case_rows += [
        ("steady", forecast_start - timedelta(days=14), 1_000_000),
        (None, CUTOFF, 1),
    ]
    sales_df = create_dataframe(
        spark,
        "category string, order_date date, quantity int",
        [*weekly_rows, *edge_case_rows],
    )

    expected, baseline = [], 16 + 1_000_000 / 364
    for offset in range(28):
        day = forecast_start + timedelta(days=offset)
        expected.append(
            (
                "steady",
                day,
                0 if offset else 9999,
                baseline,
                7.0 if offset % 7 else 70.0,
            )
        )
        expected.append(("old", day, 0, 0.0, 0.0))
    assert to_multiset(demand.forecast_demand(sales_df, forecast_start)) == to_multiset(
        expected
    )


def test_forecast_learns_yearly_seasonality_from_old_history(spark):
    forecast_start = date(2024, 12, 4)
    history_dates = [
        forecast_start - timedelta(days=days_ago) for days_ago in range(1, 2400)
    ]
    rows = [
        ("steady", day, 100 if (day.year, day.month) == (2019, 12) else 10)
        for day in history_dates
    ]
    sales_df = create_dataframe(
        spark, "category string, order_date date, quantity int", rows
    )
    assert (
        demand.forecast_demand(sales_df, forecast_start, busy_quantile=1)
        .agg(F.min("forecast_units"))
        .first()[0]
        > 12
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, export):
    purchases_sql = "SELECT DISTINCT customer_id, sls_prd_key, order_date < '2024-07-01' FROM ${dated_purchases}"
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recs_by_customer = defaultdict(list)
    for customer_id, item, is_before_cutoff in query_export(
        export.folder, purchases_sql
    ):
        if item is not None:
            (train_items if is_before_cutoff else holdout_items)[customer_id].add(item)
    for rec in sorted(queries.product_recommendations(spark, export.folder).collect()):
        recs_by_customer[rec.customer_id].append(rec)
    buyer_counts = Counter(item for items in train_items.values() for item in items)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))

    hits = Counter()
    assert recs_by_customer.keys() == train_items.keys()
    for customer_id, recs in recs_by_customer.items():
        _, ranks, items, scores = zip(*recs)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(items) & buyer_counts.keys() - train_items[customer_id]) == 10
        hits["model"] += not holdout_items[customer_id].isdisjoint(items)
        hits["charts"] += not holdout_items[customer_id].isdisjoint(
            islice(
                (item for item in best_sellers if item not in train_items[customer_id]),
                10,
            )
        )
    assert hits["model"] > 1.2 * hits["charts"]


def test_recommends_remaining_products_when_most_are_already_purchased(spark):
    purchases = {1: "abcd", 2: "abc", 3: "a"}
    rows = [
        (buyer, f"{buyer}{product}", product)
        for buyer, products in purchases.items()
        for product in products
    ]
    history_df = create_dataframe(
        spark,
        "customer_id long, sls_ord_num string, sls_prd_key string",
        [*rows, *rows, (4, "x", None)],
    )
    recs_df = recommendations.recommend(history_df, offers=2).drop("score")
    assert to_multiset(recs_df) == to_multiset([(2, 1, "d"), (3, 1, "b"), (3, 2, "c")])


def test_cost_imputation_beats_category_median_without_target_leakage(spark, export):
    estimates_pdf = (
        queries.missing_cost_estimates(spark, export.folder)
        .toPandas()
        .set_index("product_key")
    )
    labelled_pdf = estimates_pdf[estimates_pdf.cost_known]
    category_median = labelled_pdf.groupby("category_id", dropna=False).cost.transform(
        "median"
    )
    product_key = labelled_pdf.index[0]
    product_number = labelled_pdf.product_number.iloc[0]
    perturbed_df = export.gold(DIM_PRODUCTS).withColumn(
        "cost",
        when(col("product_number") == product_number, 10**9).otherwise(col("cost")),
    )
    perturbed_estimates_pdf = (
        imputation.estimate_costs(perturbed_df, export.silver(Feed.SALES))
        .toPandas()
        .set_index("product_key")
    )

    assert (
        np.isfinite(estimates_pdf.estimated_cost).all()
        and (estimates_pdf.estimated_cost > 0).all()
    )
    assert (labelled_pdf.estimated_cost / labelled_pdf.cost - 1).abs().median() < (
        category_median / labelled_pdf.cost - 1
    ).abs().median() / 2
    assert perturbed_estimates_pdf.estimated_cost[product_key] == pytest.approx(
        estimates_pdf.estimated_cost[product_key], rel=1e-9
    )


def test_product_line_model_beats_majority_class_baseline(spark, export):
    predictions_pdf = queries.missing_product_line_model(
        spark, export.folder
    ).toPandas()
    labelled_pdf = predictions_pdf[predictions_pdf.product_line != "n/a"]
    baseline_accuracy = labelled_pdf.product_line.value_counts(normalize=True).max()

    assert set(predictions_pdf.predicted_line) == {
        "Mountain",
        "Road",
        "Touring",
        "Other Sales",
    }
    assert (
        labelled_pdf.predicted_line == labelled_pdf.product_line
    ).mean() > baseline_accuracy + 0.3


def create_small_catalogue(spark, size):
    rows = [
        (key, f"P{key}", "plain tyre", "AA", "A", 5, "Touring")
        for key in range(size - 1)
    ]
    rows += [
        (key, "loner", "unique words only", None, None, 900, "Road")
        for key in range(100, 130)
    ]
    schema = (
        "product_key long, product_number string, product_name string, category_id string, category string, "
        "cost int, product_line string"
    )
    return create_dataframe(
        spark, schema, [*rows, (200, None, None, None, None, 0, "n/a")]
    )


def test_product_line_model_has_no_target_leakage(spark):
    predictions = imputation.predict_product_lines(
        create_small_catalogue(spark, 10)
    ).collect()
    assert all(row.predicted_line is not None for row in predictions)
    assert all(
        row.predicted_line != "Road"
        for row in predictions
        if row.product_number == "loner"
    )


def test_cost_imputation_uses_rare_token_in_large_vocabulary(spark):
    vocabulary = ["".join(letters) for letters in product("abcdefghijklmn", repeat=3)]
    filler_products = [
        (" ".join(random.Random(seed).sample(vocabulary, 600)), 10)
        for seed in range(200)
    ]
    keyed_products = enumerate(
        [*filler_products, *[("gilded", 1000)] * 12, ("unheard", 0)]
    )
    rows = [
        (key, f"P{key}", name, "AA", "A", cost, "Road")
        for key, (name, cost) in keyed_products
    ]
    products_df = create_dataframe(spark, create_small_catalogue(spark, 1).schema, rows)
    estimates_pdf = (
        imputation.estimate_costs(products_df, create_silver_sales(spark, []))
        .toPandas()
        .set_index("product_key")
    )
    assert estimates_pdf.estimated_cost[200] > 3 * estimates_pdf.estimated_cost[212]


def test_imputation_returns_null_with_fewer_than_ten_labelled_products(spark):
    products_df = create_small_catalogue(spark, 9)
    sales_df = create_silver_sales(spark, [])
    assert {
        row.predicted_line
        for row in imputation.predict_product_lines(products_df).collect()
    } == {None}
    assert {
        row.estimated_cost
        for row in imputation.estimate_costs(products_df, sales_df).collect()
    } == {None}


def test_only_injected_anomalies_are_flagged_and_ranked(spark):
    rng = random.Random(6)
    normal_rows = [
        make_sales_row(
            f"O{n}", f"P{n % 5}", n % 20, price=rng.randint(95, 105), quantity=n % 3 + 1
        )
        for n in range(400)
    ]
    wholesale_rows = [
        make_sales_row(f"W{n}", "P1", 77, price=100, quantity=rng.randint(300, 500))
        for n in range(20)
    ]
    injected_anomalies = {
        "price_for_product": make_sales_row("typo", price=10_000),
        "quantity_for_customer": make_sales_row("bulk", price=100, quantity=400),
        "quantity_for_product": make_sales_row(
            "first bulk", customer=99, price=100, quantity=50_000
        ),
        "ordered_before_launch": make_sales_row(
            "early", "new", 98, order_dt=20000110, ship_dt=20001215, due_dt=20001220
        ),
    }
    invalid_rows = [
        make_sales_row("negative", price=100, quantity=-400),
        make_sales_row("shipped first", price=9, ship_dt=20230101),
    ]
    invalid_rows += [
        make_sales_row("no product", None),
        make_sales_row("unknown product", "P9", quantity=9000),
        make_sales_row("no customer", "P1", None),
    ]
    sales_df = create_silver_sales(
        spark,
        [*normal_rows, *wholesale_rows, *injected_anomalies.values(), *invalid_rows],
    )
    launch_dates = [
        ("new", date(2024, 1, 1)),
        *((f"P{number}", None) for number in range(5)),
    ]
    scored_rows = anomalies.rank_anomalies(
        sales_df,
        create_dataframe(spark, "prd_key string, prd_start_dt date", launch_dates),
    ).collect()
    flagged_rows = sorted(row for row in scored_rows if row.flagged)

    assert len(scored_rows) == len(
        [*normal_rows, *wholesale_rows, *injected_anomalies]
    ) and all(row.anomaly_score >= 0 for row in scored_rows)
    assert {row.reason: row.sls_ord_num for row in flagged_rows} == {
        reason: sales_row[0] for reason, sales_row in injected_anomalies.items()
    }
    assert [row.anomaly_rank for row in flagged_rows] == [1, 2, 3, 4]
    assert flagged_rows == sorted(flagged_rows, key=lambda row: -row.anomaly_score)


def test_all_valid_sales_are_scored_and_few_are_flagged(spark, odd_export):
    valid_sales_sql = """
        SELECT sls_ord_num, sls_prd_key, sls_cust_id, order_date, shipping_date, due_date, amount, sls_quantity, price
        FROM ${judged_sales} SEMI JOIN ${silver_products} ON prd_key = sls_prd_key
        WHERE NOT bad_dates AND NOT bad_amounts AND sls_ord_num IS NOT NULL AND sls_cust_id IS NOT NULL
    """
    valid_rows = to_multiset(query_export(odd_export, valid_sales_sql))
    scored_df = queries.sales_anomaly_scores(spark, odd_export)
    assert to_multiset(scored_df.select(Feed.SALES.columns)) == valid_rows
    assert 0 < scored_df.filter("flagged").count() < valid_rows.total() / 20


def test_matches_injected_duplicate_accounts_without_false_positives(spark):
    # Synthetic data: fictional people with intentional typos.
    rng = random.Random(7)

    def generate_name():
        return "".join(rng.choices("abcdefghijklmnop", k=8))

    def generate_birthdate():
        return str(date(1950, 1, 1) + timedelta(days=rng.randrange(18_000)))

    originals = [
        [
            customer_id,
            generate_name(),
            generate_name(),
            generate_birthdate(),
            rng.choice("vwxyz"),
        ]
        for customer_id in range(2000)
    ]
    perturbations = [
        lambda first, last, birthdate: (first, last, birthdate),
        lambda first, last, birthdate: (
            first[1:],
            last[:3] + "zz" + last[5:],
            birthdate,
        ),
        lambda first, last, birthdate: (first, last + "e", None),
        lambda first, last, birthdate: (first, last, generate_birthdate()),
    ]
    duplicates = [
        [5000 + n, *perturbations[n % 4](*originals[n][1:4]), originals[n][4]]
        for n in range(120)
    ]
    birthdates = ["1955-11-22", "1980-03-04", "1980-03-05"]
    same_name_rows = [
        [6000 + n, "anna", "meyer", birthdate, "v"]
        for n, birthdate in enumerate(birthdates)
    ]
    same_number_rows = [
        [7000, generate_name(), generate_name(), generate_birthdate(), "v"],
        *([n, "jo", "shared", "1970-01-01", "w"] for n in (7001, 7002)),
    ]
    missing_number_rows = [[n, "no", "number", "1971-01-01", "w"] for n in (8000, 8001)]
    customer_numbers = [
        (person[0], f"K{person[0]}")
        for person in originals + duplicates + same_name_rows
    ]
    customer_numbers += [(person[0], "one number") for person in same_number_rows]
    customer_numbers += [(1000 + n, f"k{1500 + n} ") for n in range(40)]
    schema = "customer_id long, first_name string, last_name string, birthdate string, country string"
    null_rows = [(9000, *[None] * 4), (9001, *[None] * 4)]
    profiles_df = create_dataframe(
        spark,
        schema,
        [
            *originals,
            *duplicates,
            *same_name_rows,
            *same_number_rows,
            *missing_number_rows,
            *null_rows,
        ],
    )

    matches_df = match_accounts(
        create_dataframe(spark, "cst_id long, cst_key string", customer_numbers),
        profiles_df,
    )
    expected = [(n, 5000 + n, "different") for n in range(120)]
    expected += [(6001, 6002, "different"), (7001, 7002, "same"), (8000, 8001, None)]
    assert to_multiset(
        matches_df.select("customer_id_a", "customer_id_b", "number")
    ) == to_multiset(expected)


def test_probabilistic_matches_cover_and_extend_rule_based_matches(spark, export):
    rule_based_pairs = query_export(
        export.folder,
        "SELECT customer_id_a, customer_id_b FROM ${near_duplicate_customers}",
    )
    matches_df = probabilistic_customer_match(spark, export.folder).select(
        "customer_id_a", "customer_id_b"
    )
    roots = dict(find_component_roots(matches_df).collect())

    assert [
        (a, b) for a, b in rule_based_pairs if roots.get(a, a) != roots.get(b, b)
    ] == []
    assert to_multiset(matches_df) - to_multiset(rule_based_pairs)
