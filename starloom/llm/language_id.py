"""Language identification by the character model with the lowest cross-entropy, with calibrated rejection.

A text is rejected if its cross-entropy is much higher than that of held-out texts in its predicted language. This
check scores each chunk of the text with its own best language, so text that mixes known languages is kept, while
gibberish and unknown languages are rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial
from math import inf, log2, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, struct, xxhash64

from starloom.llm.arrays import split_segments, sum_segments
from starloom.llm.characters import LETTER, CharacterBatch
from starloom.llm.corpus import sanitise_text
from starloom.llm.kneser_ney import (
    ALPHABET,
    CharacterModel,
    NgramBatch,
    count_ngrams,
    estimate_models,
)
from starloom.llm.workers import batch_udf
from starloom.session import run_concurrently
from starloom.sources.scratch import materialise

UNDETERMINED = "und"
CHUNK_CHARACTERS = 32
# One fold of the training texts is held out to calibrate rejection. Each threshold needs a minimum number of texts.
CALIBRATION_FOLDS, LEAST_CALIBRATION_TEXTS = 8, 5
# Text length at which the sampling variance of the cross-entropy equals its variance between topics.
STABLE_LENGTH_CHARACTERS = 256
# Minimum standard deviation, in bits, assumed for the cross-entropy of long texts in one language.
MIN_STDDEV = 0.1
# Lower bound on bits per character when three quarters of a text's characters are unknown to every model.
UNSEEN_SCRIPT_BITS = 0.75 * log2(ALPHABET)

_PREDICTION_SCHEMA = "lang string, score double, rejected boolean, cross_entropy double, best_fit double, characters long"


class RejectionThreshold(NamedTuple):
    """The mean cross-entropy, the margin allowed above it for a long text, and a ceiling for texts of any length."""

    usual: float = UNSEEN_SCRIPT_BITS
    margin: float = 0.0
    ceiling: float = UNSEEN_SCRIPT_BITS


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with a character model and a rejection threshold for each language.

    A language with too few held-out texts for its own threshold falls back to one pooled over all languages. The
    pooled threshold always rejects unseen scripts, even if the whole corpus is too small to calibrate it.
    """

    models: dict[str, CharacterModel]
    limits: dict[str, RejectionThreshold] = field(default_factory=dict)
    pooled_limit: RejectionThreshold = RejectionThreshold()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        false_rejection_rate: float = 0.01,
        max_ngrams: int | None = None,
    ) -> LanguageIdentifier:
        """Train on the full ``text`` of every row with a non-null ``lang``. Duplicate rows are counted each time.

        Args:
            false_rejection_rate: upper bound on the rejection rate for texts similar to the held-out set. The margin
                comes from Cantelli's inequality, which holds for any distribution, so the actual rate is far lower.
            max_ngrams: prune the models to this combined size, trading accuracy for lower memory use on the workers
                they are broadcast to. By default every n-gram is kept.
        """
        is_holdout = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0
        label = struct(
            col("lang").cast("string").alias("lang"), is_holdout.alias("held_back")
        )
        texts = docs.filter(col("lang").isNotNull()).select(
            label.alias("label"), sanitise_text().alias("text")
        )
        counts = materialise(count_ngrams(texts)).select("label.*", "gram", "count")

        def calibrate() -> tuple[dict[str, RejectionThreshold], RejectionThreshold]:
            identifier = cls(
                estimate_models(counts.filter(~col("held_back")), max_ngrams)
            )
            return identifier._limits(
                texts.filter("label.held_back"), sqrt(1 / false_rejection_rate - 1)
            )

        models, thresholds = run_concurrently(
            docs.sparkSession, [partial(estimate_models, counts, max_ngrams), calibrate]
        )
        return cls(models, *thresholds)

    def identify(self, text: Column | str) -> Column:
        """Predict the language of the full text and return the result as a struct column.

        ``lang`` is the most likely language, with ties broken alphabetically, and is set even for ``rejected`` text.
        ``score`` is its confidence, or 0 if rejected. ``cross_entropy`` is that language's bits per character over
        ``characters`` characters, and ``best_fit`` is the same measure using the best language for each chunk.

        A null or empty text, or one without letters, is ``und`` and rejected. If no models were trained, all other
        texts are ``und`` but not rejected. Rows are scored independently and no other column is affected, so
        duplicate rows get identical predictions and an empty DataFrame stays empty.
        """
        broadcast = SparkSession.active().sparkContext.broadcast(self)
        return batch_udf(
            lambda texts: broadcast.value._verdicts(texts.to_pylist()),
            _PREDICTION_SCHEMA,
        )(sanitise_text(text))

    def _verdicts(self, texts: Sequence[str]) -> pa.StructArray:
        batch = CharacterBatch(texts)
        has_letter = np.maximum.reduceat(batch.classes, batch.bounds[:-1]) >= LETTER
        ngrams = NgramBatch.of(batch)
        lengths = np.maximum(np.diff(ngrams.bounds), 1)
        chunk_offsets, text_offsets = split_segments(ngrams.bounds, CHUNK_CHARACTERS)

        languages = np.array(list(self.models) or [UNDETERMINED])
        chunk_bits = np.zeros((len(languages), len(chunk_offsets) - 1), np.float32)
        for row, model in enumerate(self.models.values()):
            chunk_bits[row] = sum_segments(
                model.bits(ngrams.grams).take(ngrams.numbers), chunk_offsets
            )
        entropies = (
            np.array([sum_segments(row, text_offsets) for row in chunk_bits]) / lengths
        )
        best_index = entropies.argmin(axis=0)
        min_entropy = entropies.min(axis=0)
        best_fit = sum_segments(chunk_bits.min(axis=0), text_offsets) / lengths

        mean, margin, ceiling = np.array(
            [self.limits.get(lang, self.pooled_limit) for lang in languages]
        )[best_index].T
        threshold = np.minimum(
            mean + margin * np.sqrt(1 + STABLE_LENGTH_CHARACTERS / lengths), ceiling
        )
        rejected = ~has_letter | (best_fit > threshold)
        # Characters are far from independent, so scale the evidence by the square root of the text length.
        confidence = 1 / np.exp2((min_entropy - entropies) * np.sqrt(lengths)).sum(
            axis=0
        )
        predictions = {
            "lang": np.where(has_letter, languages[best_index], UNDETERMINED).tolist(),
            "score": np.where(rejected | (not self.models), 0.0, confidence),
            "rejected": rejected,
            "cross_entropy": min_entropy,
            "best_fit": best_fit,
            "characters": np.diff(ngrams.bounds),
        }
        return pa.record_batch(predictions).to_struct_array()

    def _limits(
        self, holdout: DataFrame, num_stddevs: float
    ) -> tuple[dict[str, RejectionThreshold], RejectionThreshold]:
        """Fit the per-language and pooled thresholds, giving longer, less noisy texts more weight."""
        predictions = holdout.select(
            "label.lang", self.identify("text").alias("verdict")
        )
        entropy = col("verdict.best_fit")
        length = col("verdict.characters")
        weight = length / (length + STABLE_LENGTH_CHARACTERS)
        moments = predictions.groupBy("lang").agg(
            count_if(length > 0),
            F.sum(weight),
            F.sum(weight * entropy),
            F.sum(weight * entropy * entropy),
        )
        lang_moments = {
            lang: sums
            for lang, *sums in sorted(moments.collect())
            if lang in self.models and sums[0]
        }
        thresholds = {
            lang: threshold
            for lang, sums in lang_moments.items()
            if (threshold := _fit_threshold([sums], num_stddevs, inf))
        }
        return (
            thresholds,
            _fit_threshold(list(lang_moments.values()), num_stddevs, UNSEEN_SCRIPT_BITS)
            or RejectionThreshold(),
        )


def _fit_threshold(
    moments: list[list[float]], num_stddevs: float, ceiling: float
) -> RejectionThreshold | None:
    """Fit one threshold from the moments of one or more languages, or return None if there are too few texts.

    Uses the pooled within-language variance. Including between-language variance would make it accept anything.
    """
    num_texts, weight, total, sum_squares = np.reshape(moments, (-1, 4)).T
    degrees_of_freedom = (num_texts - 1).sum()
    if degrees_of_freedom < LEAST_CALIBRATION_TEXTS - 1:
        return None
    variance = max(
        (sum_squares - total**2 / weight).sum() / degrees_of_freedom, MIN_STDDEV**2
    )
    return RejectionThreshold(
        round(float(total.sum() / weight.sum()), 4),
        round(num_stddevs * sqrt(variance), 4),
        ceiling,
    )


def drop_unidentified(
    docs: DataFrame, identifier: LanguageIdentifier | None = None
) -> DataFrame:
    """Filter out documents rejected by ``identifier``, which by default is trained on the documents' own labels."""
    return docs.filter(
        ~(identifier or LanguageIdentifier.fit(docs)).identify("text")["rejected"]
    )
