"""A toxicity classifier regularised by counterfactual logit pairing (Garg et al., AIES 2019).

Each text is split into passages and takes the maximum passage score, so toxic content is not diluted in long texts.
Passages are scored by logistic regression over word and word-prefix features.

Identity terms are frequent in abusive text, so a naive classifier learns to flag any mention of them. To counter
this, every labelled sentence with an identity term is paired with a copy that uses a different term, and their logit
difference ``d`` is penalised by ``log cosh(d / 2)``. This is equivalent to the logistic loss of their feature
difference averaged over both labels, so the penalty is passed to MLlib as two extra training rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, greatest, lit, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starloom.llm.arrays import (
    SortedLookupTable,
    split_segments,
    factorise,
    offsets_to_segment_ids,
    sum_segments,
    mix64,
)
from starloom.llm.characters import CharacterBatch, hash_words
from starloom.llm.corpus import sanitise_text
from starloom.llm.workers import batch_udf, map_batches
from starloom.sources.scratch import materialise

THRESHOLD = 0.7
PASSAGE_WORDS = 256
PREFIX_LENGTHS = (3, 4, 5, 6)
# Words and prefixes are hashed into 2 ** FEATURE_BITS features to bound the model size.
FEATURE_BITS = 22
# Minimum log-likelihood ratio for a feature to be considered associated with toxic texts.
MIN_EVIDENCE = 4.0
L2_REGULARISATION = 0.05

# Groups of interchangeable identity terms. The first term in each group is neutral.
IDENTITY_TERMS = tuple(
    tuple(terms.split())
    for terms in (
        "local christian muslim jewish hindu buddhist sikh catholic atheist",
        "locals christians muslims jews hindus buddhists sikhs catholics atheists",
        "nearby black white asian african arab chinese european hispanic indian mexican",
        "residents asians africans arabs europeans hispanics indians mexicans immigrants refugees",
        "tall gay lesbian bisexual straight queer transgender nonbinary",
        "busy blind deaf disabled autistic elderly",
        "person man woman boy girl",
        "people men women boys girls",
    )
)

_SENTENCE_ENDS = [ord(char) for char in ".!?\n"]
_TRAINING_SCHEMA = StructType().add("toxic", "boolean").add("features", VectorUDT())


class _Words:
    """A tokenised batch of texts with hashed features.

    ``features`` has one row per distinct word, with -1 where the word is too short for a prefix feature.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        self._batch = batch = CharacterBatch(texts)
        self._starts, ends = batch.words()
        self.hashes = batch.hashes(self._starts, ends)
        self.bounds = np.searchsorted(self._starts, batch.bounds)
        self.numbers, unique_idx = factorise(self.hashes)
        starts, ends = self._starts[unique_idx], ends[unique_idx]
        prefixes = [
            ~batch.hashes(starts, np.minimum(starts + length, ends))
            for length in PREFIX_LENGTHS
        ]
        features = (
            np.column_stack([self.hashes[unique_idx], *prefixes]) >> 64 - FEATURE_BITS
        ).view(np.int64)
        self.features = np.where(
            (ends - starts)[:, None] > (0, *PREFIX_LENGTHS), features, -1
        )

    def sentence_bounds(self) -> np.ndarray:
        ends = np.searchsorted(
            self._starts, np.flatnonzero(np.isin(self._batch.codes, _SENTENCE_ENDS))
        )
        return np.union1d(ends, self.bounds)

    def passage_scores(
        self, weights: SortedLookupTable
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return length-normalised weight sums per passage, passage offsets in words, and text offsets in passages."""
        passage_offsets, text_offsets = split_segments(self.bounds, PASSAGE_WORDS)
        sums = sum_segments(
            weights.get(self.features, 0).sum(axis=1)[self.numbers], passage_offsets
        )
        return (
            sums * _length_normalisation(np.diff(passage_offsets)),
            passage_offsets,
            text_offsets,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with a weight per selected feature and a bias (the logit of a passage with no such features)."""

    weights: SortedLookupTable
    bias: float

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
        counterfactual_weight: float = 5.0,
    ) -> ToxicityModel:
        """Fit the model on ``text, toxic`` rows, after dropping null labels and duplicates.

        If no feature is predictive of toxicity, as with empty or single-class input, the model predicts the
        smoothed toxic base rate for every text.

        Args:
            identity_terms: groups of single words that are swapped for each other.
            counterfactual_weight: weight of the penalty on one counterfactual pair, relative to one labelled text.
        """
        labelled = train_df.select(
            sanitise_text().alias("text"), col("toxic").cast("boolean").alias("toxic")
        ).dropna()
        texts = materialise(labelled.distinct())
        n_pos, n_neg = texts.agg(count_if("toxic"), count_if(~col("toxic"))).first()
        scales = _select_features(texts)
        if not len(scales.keys):
            return cls(scales, log((n_pos + 1) / (n_neg + 1)))

        encoder = train_df.sparkSession.sparkContext.broadcast(
            _Encoder(scales, identity_terms)
        )
        examples = map_batches(
            texts, lambda batch: encoder.value.examples(batch), _TRAINING_SCHEMA
        )
        is_pair = col("toxic").isNull()
        labels = when(is_pair, lit([0, 1])).otherwise(array(col("toxic").cast("int")))
        weight = (
            when(is_pair, counterfactual_weight / 2)
            .when(col("toxic"), sqrt(n_neg / n_pos))
            .otherwise(1.0)
        )
        weighted_examples = examples.select(
            "features", explode(labels).alias("label"), weight.alias("weight")
        )
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=L2_REGULARISATION / (n_pos + n_neg),
            fitIntercept=False,
            standardization=False,
        )
        *coefficients, bias = estimator.fit(
            materialise(weighted_examples)
        ).coefficients.toArray()
        return cls(
            SortedLookupTable(scales.keys, scales.values * coefficients),
            bias * _Encoder.BIAS_SCALE,
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts are scored from the bias alone.

        Rows are scored independently using only the text column, so duplicate rows get identical scores and empty
        input returns no rows.
        """
        model = SparkSession.active().sparkContext.broadcast(self)
        return batch_udf(
            lambda texts: model.value._scores(texts.to_pylist()), "double"
        )(sanitise_text(text))

    def _scores(self, texts: Sequence[str]) -> pa.Array:
        scores, _, text_offsets = _Words(texts).passage_scores(self.weights)
        logits = self.bias + np.maximum.reduceat(scores, text_offsets[:-1])
        return pa.array(np.exp(-np.logaddexp(0, -logits)))


class _Encoder:
    """Encodes labelled texts as training rows. The last feature is the bias, which cancels in counterfactual pairs."""

    # The bias is encoded as a large constant feature so that the L2 penalty barely affects it.
    BIAS_SCALE = 5.0

    def __init__(
        self, scales: SortedLookupTable, identity_terms: Sequence[Sequence[str]]
    ) -> None:
        self._scales = scales
        self._columns = SortedLookupTable(scales.keys, np.arange(len(scales.keys)))
        groups = [group for group in identity_terms if len(group) > 1]
        terms = [term for group in groups for term in group]
        if len(hashes := hash_words(terms)) != len(terms):
            raise ValueError("each identity term must be a single word")
        self._terms = SortedLookupTable.of(hashes, np.arange(len(terms)))
        words = _Words(terms)
        self._term_columns = self._columns.get(words.features, -1)[words.numbers]
        sizes = np.array([len(group) for group in groups], np.int64)
        self._group_sizes = np.repeat(sizes, sizes)
        self._group_starts = np.repeat(np.cumsum(sizes) - sizes, sizes)

    def examples(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield each text's top-scoring passage with its label, then each counterfactual pair with a null label."""
        words = _Words(batch["text"].to_pylist())
        columns = self._columns.get(words.features, -1)
        yield pa.record_batch(
            {"toxic": batch["toxic"], "features": self._worst_passages(words, columns)}
        )
        differences = self._swap_differences(words, columns)
        yield pa.record_batch(
            {"toxic": pa.nulls(len(differences), pa.bool_()), "features": differences}
        )

    def _worst_passages(self, words: _Words, columns: np.ndarray) -> pa.Array:
        scores, passage_offsets, text_offsets = words.passage_scores(self._scales)
        top_passages = np.lexsort((-scores, offsets_to_segment_ids(text_offsets)))[
            text_offsets[:-1]
        ]
        passage_ids = offsets_to_segment_ids(passage_offsets)
        word_idx = np.flatnonzero(np.isin(passage_ids, top_passages))
        rows = offsets_to_segment_ids(words.bounds)[word_idx]
        weights = _length_normalisation(np.diff(passage_offsets))[passage_ids[word_idx]]
        return self._vectors(
            len(top_passages),
            rows,
            columns[words.numbers[word_idx]],
            weights,
            self.BIAS_SCALE,
        )

    def _swap_differences(self, words: _Words, columns: np.ndarray) -> pa.Array:
        term_ids = self._terms.get(words.hashes, -1)
        mentions = np.flatnonzero(term_ids >= 0)
        sentence_offsets = words.sentence_bounds()
        sentence_ids, rows = np.unique(
            offsets_to_segment_ids(sentence_offsets)[mentions], return_inverse=True
        )

        # Pick the replacement term by sentence hash, so it varies across sentences but is deterministic across runs.
        sentence_hashes = mix64(
            np.add.reduceat(words.hashes, sentence_offsets[:-1])[sentence_ids]
        )[rows].view(np.int64)
        original_ids = term_ids[mentions]
        starts = self._group_starts[original_ids]
        sizes = self._group_sizes[original_ids]
        swapped_ids = (
            starts + (original_ids - starts + 1 + sentence_hashes % (sizes - 1)) % sizes
        )

        weights = _length_normalisation(np.diff(sentence_offsets))[sentence_ids][rows]
        pair_cols = self._term_columns[np.concatenate([original_ids, swapped_ids])]
        return self._vectors(
            len(sentence_ids),
            np.tile(rows, 2),
            pair_cols,
            np.concatenate([weights, -weights]),
            0.0,
        )

    def _vectors(
        self,
        count: int,
        rows: np.ndarray,
        columns: np.ndarray,
        weights: np.ndarray,
        bias: float,
    ) -> pa.Array:
        """Build sparse MLlib vectors by adding each word's scaled weight to each of its feature columns."""
        width = len(self._scales.keys) + 1
        word_idx, slot = np.nonzero(columns >= 0)
        indices = np.concatenate(
            [
                rows[word_idx] * width + columns[word_idx, slot],
                np.arange(count) * width + width - 1,
            ]
        )
        values = np.concatenate(
            [
                weights[word_idx] * self._scales.values[columns[word_idx, slot]],
                np.full(count, bias),
            ]
        )
        indices, inverse = np.unique(indices, return_inverse=True)
        offsets = np.searchsorted(indices, np.arange(count + 1) * width)
        fields = [
            pa.array(np.zeros(count, np.int8)),
            pa.array(np.full(count, width, np.int32)),
            pa.ListArray.from_arrays(offsets, (indices % width).astype(np.int32)),
            pa.ListArray.from_arrays(
                offsets, np.bincount(inverse, values).astype(np.float64)
            ),
        ]
        return pa.StructArray.from_arrays(fields, VectorUDT.sqlType().names).cast(
            to_arrow_type(VectorUDT())
        )


def _select_features(texts: DataFrame) -> SortedLookupTable:
    """Select features that are over-represented in toxic texts, scaling each by how specific it is to them."""
    counts = map_batches(
        texts, _count_features, "feature long, toxic long, total long"
    ).groupBy("feature")
    counts = materialise(
        counts.agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    )
    toxic_sum, total_sum = (
        count or 0 for count in counts.agg(F.sum("toxic"), F.sum("total")).first()
    )
    base_rate = (toxic_sum + 1) / (total_sum + 2)

    toxic, total = col("toxic"), col("total")
    log_likelihood_ratio = sum(
        observed * F.log(greatest(observed, lit(1)) / (total * expected_rate))
        for observed, expected_rate in (
            (toxic, base_rate),
            (total - toxic, 1 - base_rate),
        )
    )
    purity = (toxic / (total + 2) - base_rate) / (1 - base_rate)
    selected = counts.filter((purity > 0) & (log_likelihood_ratio >= MIN_EVIDENCE))
    scales = selected.select("feature", (3 * purity * purity).alias("scale")).toArrow()
    return SortedLookupTable.of(
        scales["feature"].to_numpy(), scales["scale"].to_numpy()
    )


def _count_features(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Compute each feature's document frequency in a batch, over toxic texts and over all texts."""
    words = _Words(batch["text"].to_pylist())
    features = words.features.ravel()
    codes, unique_idx = factorise(features)
    pairs = np.sort(
        offsets_to_segment_ids(words.bounds)[:, None] << 32
        | codes.reshape(words.features.shape)[words.numbers],
        None,
    )
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[pairs >> 32]
    toxic, total = (
        np.bincount(subset & 0xFFFFFFFF, minlength=len(unique_idx))
        for subset in (pairs[is_toxic], pairs)
    )
    unique_features = features[unique_idx]
    yield pa.record_batch(
        {"feature": unique_features, "toxic": toxic, "total": total}
    ).filter(unique_features >= 0)


def _length_normalisation(word_counts: np.ndarray) -> np.ndarray:
    """Return the per-word weight for passages of the given lengths. Words in shorter passages get more weight."""
    return np.sqrt(PASSAGE_WORDS / (word_counts + PASSAGE_WORDS / 4))
