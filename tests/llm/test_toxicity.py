"""Tests for the toxicity classifier on held-out documents and neutral mentions of identity terms."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starloom.llm.queries import toxicity_scores
from starloom.llm.toxicity import THRESHOLD, ToxicityModel
from tests.llm.support import evaluate_column, read_sample_rows, with_clashing_columns
from tests.support import to_multiset, create_dataframe, sample_export_path

FILLER_WORDS = "we met near the old market and talked about rain trains music bread gardens work".split()
IDENTITY_TERMS = ["muslim", "christian", "gay", "deaf"]


def make_labelled_df(spark, rows):
    return with_clashing_columns(
        create_dataframe(spark, "text string, toxic int", rows)
    )


def score_texts(spark, model, texts):
    return evaluate_column(spark, model.score("text"), texts)


@pytest.fixture(scope="module")
def biased_labels(spark):
    # Synthetic sentences. Identity terms appear only in toxic examples, mimicking the bias in scraped labels.
    rng = random.Random(1)

    def make_sentence(*words):
        return " ".join([*rng.sample(FILLER_WORDS, 6), *words]) + "."

    toxic = [
        (
            make_sentence(
                rng.choice(IDENTITY_TERMS),
                rng.choice(["nitwit", "dolt", "oaf", "twerp"]),
            ),
            1,
        )
        for _ in range(200)
    ]
    clean = [(make_sentence(), 0) for _ in range(600)]
    return make_labelled_df(
        spark, [*toxic, *toxic[:9], *clean, (None, 0), ("", 1), ("oaf", None)]
    )


@pytest.fixture(scope="module")
def model(biased_labels):
    return ToxicityModel.fit(biased_labels)


def test_counterfactual_penalty_removes_identity_bias_and_still_flags_insults(
    spark, biased_labels, model
):
    neutral = [
        f"We met a {term} neighbour and a {term} baker." for term in IDENTITY_TERMS
    ]
    baseline = ToxicityModel.fit(biased_labels, counterfactual_weight=0)

    assert min(score_texts(spark, baseline, neutral)) >= THRESHOLD
    assert max(score_texts(spark, model, neutral)) < 0.1
    assert (
        min(
            score_texts(
                spark, model, ["What a NITWIT!", "We met that dolt near the market."]
            )
        )
        >= THRESHOLD
    )


def test_score_is_stable_across_identity_terms(spark, model):
    assert (
        np.ptp(
            score_texts(
                spark,
                model,
                [f"the {term} oaf" for term in [*IDENTITY_TERMS, "hindu", "tall"]],
            )
        )
        < 0.02
    )


def test_long_text_does_not_dilute_toxicity_score(spark, model):
    filler = " ".join(FILLER_WORDS * 20_000)
    clean_score, toxic_score, *empty_scores = score_texts(
        spark, model, [filler, filler + " nitwit, oaf, dolt", None, "", "?"]
    )
    assert (
        clean_score < 0.1
        and toxic_score >= THRESHOLD
        and len(set(empty_scores)) == 1
        and 0 < empty_scores[0] < 0.1
    )


@pytest.mark.parametrize(
    ("rows", "share"),
    [([], 0.5), ([("a", 0), ("b", 0)], 0.25), ([("a", 1), (None, 1)], 0.75)],
)
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(spark, rows, share):
    constant_model = ToxicityModel.fit(make_labelled_df(spark, rows))
    assert score_texts(spark, constant_model, ["a", None]) == pytest.approx([share] * 2)
    assert score_texts(spark, constant_model, []) == []


def test_held_out_predictions_are_accurate_without_label_leakage(spark, tmp_path):
    labels = dict(read_sample_rows("sf0.1", "labels", "doc_id", "toxic"))
    result = (
        toxicity_scores(spark, sample_export_path("sf0.1"))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    confusion = to_multiset(
        (toxic, result.predicted[doc_id])
        for doc_id, toxic in labels.items()
        if result.held_out[doc_id]
    )

    flipped_labels = [
        (doc_id, toxic ^ int(result.held_out[doc_id]))
        for doc_id, toxic in labels.items()
    ]
    create_dataframe(spark, "doc_id long, toxic int", flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(
        f"{sample_export_path('sf0.1')}/documents.parquet"
    )
    flipped_result = (
        toxicity_scores(spark, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )

    assert (
        confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] <= 0.005 * confusion[0, 0]
    )
    assert flipped_result.score.to_numpy() == pytest.approx(
        result.score.to_numpy(), abs=0.01
    )
