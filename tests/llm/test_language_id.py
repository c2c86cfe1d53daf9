"""Tests for Kneser-Ney models against a reference implementation, and language identification on held-out documents."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from starloom.llm import kneser_ney
from starloom.llm.corpus import read_table
from starloom.llm.kneser_ney import ALPHABET, DISCOUNT, ORDER
from starloom.llm.language_id import LanguageIdentifier, drop_unidentified
from starloom.llm.queries import language_predictions
from tests.llm.support import evaluate_column, read_sample_rows, with_clashing_columns
from tests.support import to_multiset, create_dataframe, sample_export_path

TRAINING_TEXT = "The cat, the  HAT; that théme -- then the other cat"
NORMALISED_TEXT = " " * (ORDER - 1) + "the cat the hat that théme then the other cat "


def reference_probability(gram):
    """Compute the interpolated Kneser-Ney probability directly from its definition."""
    if not gram:
        return 1 / ALPHABET
    max_order_grams = [
        NORMALISED_TEXT[i : i + ORDER] for i in range(len(NORMALISED_TEXT) - ORDER + 1)
    ]
    counts = Counter(
        max_order_grams
        if len(gram) == ORDER
        else (
            observed[1:] for observed in {g[-len(gram) - 1 :] for g in max_order_grams}
        )
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == gram[:-1]
    ]
    if not successor_counts:
        return reference_probability(gram[1:])
    return (
        max(counts[gram] - DISCOUNT, 0)
        + DISCOUNT * len(successor_counts) * reference_probability(gram[1:])
    ) / sum(successor_counts)


def model_probabilities(model, grams):
    return np.exp2(
        -model.bits(
            np.array([list(map(ord, gram)) for gram in grams], np.uint32)
        ).astype(float)
    )


def make_labelled_df(spark, rows):
    return with_clashing_columns(
        create_dataframe(spark, "doc_id long, text string, lang string", rows)
    )


def predict_languages(spark, identifier, texts):
    return evaluate_column(spark, identifier.identify("text"), texts)


@pytest.fixture(scope="module")
def counts(spark):
    ngram_counts = kneser_ney.count_ngrams(
        create_dataframe(
            spark, "label string, text string", [("xx", TRAINING_TEXT), ("xx", "")]
        )
    )
    return create_dataframe(
        spark, "lang string, gram string, count long", ngram_counts.collect()
    )


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.fit(
        read_table(spark, sample_export_path("sf0.01"), "documents").filter(
            "lang != 'es'"
        )
    )


@pytest.fixture(scope="module")
def texts():
    return {
        lang: text
        for lang, text in read_sample_rows("sf0.001", "documents", "lang", "text")
        if len(text) > 1500
    }


def test_probabilities_match_reference(counts):
    grams = ["the ", " the", "e ca", "xhat", "xxat", "   t", "théx", "zzzz"]
    model = kneser_ney.estimate_models(counts, 1000)["xx"]
    assert model_probabilities(model, grams) == pytest.approx(
        [reference_probability(gram) for gram in grams], rel=1e-4
    )


def test_pruned_model_respects_size_limit_and_sums_to_one(counts):
    model = kneser_ney.estimate_models(counts, 20)["xx"]
    vocabulary = sorted(set(NORMALISED_TEXT))
    assert 0 < len(model.shares.keys) <= 20
    for context in (" th", "the", "zzz"):
        *seen_probs, unseen_prob = model_probabilities(
            model, [context + symbol for symbol in [*vocabulary, "z"]]
        )
        assert sum(seen_probs) + unseen_prob * (
            ALPHABET - len(vocabulary)
        ) == pytest.approx(1, abs=1e-4)


def test_pruning_preserves_unigrams(counts):
    grams = ["zzz" + symbol for symbol in sorted(set(NORMALISED_TEXT))]
    model = kneser_ney.estimate_models(counts, 5)["xx"]
    assert model_probabilities(model, grams) == pytest.approx(
        [reference_probability(gram) for gram in grams], rel=1e-4
    )


def test_unused_ngram_budget_is_reallocated_to_large_model(spark, counts):
    size = len(kneser_ney.estimate_models(counts, 1000)["xx"].shares.keys)
    small_model_counts = create_dataframe(
        spark,
        "lang string, gram string, count long",
        [(f"s{n}", "   a", 1) for n in range(9)],
    )
    models = kneser_ney.estimate_models(
        counts.union(small_model_counts), size + 9 * ORDER
    )
    assert [len(model.shares.keys) for model in models.values()] == [ORDER] * 9 + [size]


def test_large_model_is_not_pruned_by_default(spark):
    # Synthetic language with a large alphabet.
    text = "".join(map(chr, random.Random(1).choices(range(0x4E00, 0x6000), k=350_000)))
    padded = f"{' ' * (ORDER - 1)}{text} "
    grams = {
        padded[end - length : end]
        for end in range(ORDER, len(padded) + 1)
        for length in range(1, ORDER + 1)
    }
    model = LanguageIdentifier.fit(make_labelled_df(spark, [(1, text, "xx")])).models[
        "xx"
    ]
    assert len(model.shares.keys) == len(grams) > 1_000_000


def test_held_out_documents_are_identified_and_not_rejected(spark):
    labels = dict(read_sample_rows("sf0.01", "documents", "doc_id", "lang"))
    rows = language_predictions(spark, sample_export_path("sf0.01")).collect()
    held_out = [row for row in rows if row.held_out]

    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.97
    assert np.mean([row.rejected for row in held_out]) <= 0.01


def test_unknown_languages_and_gibberish_are_rejected_but_mixed_texts_are_not(
    spark, identifier, texts
):
    # The gibberish is synthetic.
    gibberish = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz ", k=300))
    mixed = texts["en"] + texts["fr"][:300]
    predictions = predict_languages(
        spark, identifier, [texts["es"], gibberish, "это другой язык " * 5, mixed]
    )
    assert [prediction.rejected for prediction in predictions] == [
        True,
        True,
        True,
        False,
    ]
    assert {prediction.lang for prediction in predictions} <= {
        "de",
        "en",
        "fr",
    } and predictions[-1].lang == "en"


def test_unknown_texts_are_rejected_despite_single_document_label(spark):
    # The single-document label, the foreign texts and the gibberish in that label's script are synthetic.
    labelled_rows = [
        *read_sample_rows("sf0.001", "documents", "doc_id", "text", "lang"),
        (-1, "αβγδ εζηθ ικλμ νξοπ ρστυ", "stray"),
    ]
    unknown_texts = [
        "это другой язык " * 5,
        "这是另一种语言" * 10,
        "υσπξ μκθζ δβτρ ονλι ηεγα " * 20,
    ]
    docs = make_labelled_df(
        spark,
        [
            *labelled_rows,
            *((-2 - i, text, None) for i, text in enumerate(unknown_texts)),
        ],
    )
    assert to_multiset(drop_unidentified(docs).select("doc_id")) == to_multiset(
        row[:1] for row in labelled_rows
    )


def test_rejects_unseen_scripts_when_corpus_is_too_small_to_calibrate(spark):
    rows = [
        (1, TRAINING_TEXT, "xx"),
        (2, "another cat on the mat", None),
        (3, "это другой язык " * 5, None),
    ]
    assert to_multiset(drop_unidentified(make_labelled_df(spark, rows))) == to_multiset(
        make_labelled_df(spark, rows[:2])
    )


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, identifier, texts
):
    long_text = texts["en"][:1500] * 100 + texts["de"][:1500] * 900
    predictions = predict_languages(
        spark, identifier, [None, "", "12 !? 🙂\u0301", long_text]
    )
    assert [prediction[:3] for prediction in predictions] == [
        ("und", 0.0, True)
    ] * 3 + [("de", 1.0, False)]


def test_ties_break_alphabetically_and_fit_handles_edge_case_rows(spark):
    rows = [
        (1, "same words", "zz"),
        (1, "same words", "aa"),
        (None, None, "aa"),
        (2, "other", None),
        (3, "1", "b"),
    ]
    identifier = LanguageIdentifier.fit(make_labelled_df(spark, rows * 2))
    assert [
        prediction[:3]
        for prediction in predict_languages(spark, identifier, ["same"] * 2)
    ] == [("aa", 0.5, False)] * 2


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "kept", None), (1, "kept", None), (None, "kept", None), (2, None, None)]],
)
def test_drops_only_texts_without_letters_from_unlabelled_corpus(spark, rows):
    assert to_multiset(drop_unidentified(make_labelled_df(spark, rows))) == to_multiset(
        make_labelled_df(spark, rows[:3])
    )
