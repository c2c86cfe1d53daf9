"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

Text is normalised to lowercase words, each followed by one space. Spark counts and smooths the n-grams over all
training texts, and each language's trained model is stored as two lookup tables sorted by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    left,
    lit,
    log2,
    right,
    substr,
    xxhash64,
)

from starloom.llm.arrays import HASH_BASE, SortedLookupTable, factorise, window_hashes
from starloom.llm.characters import MARK, CharacterBatch
from starloom.llm.workers import map_batches

ORDER = 4
DISCOUNT = 0.75
# Alphabet size of the uniform distribution that unigrams back off to.
ALPHABET = 1 << 16

_SPACE = ord(" ")
_NGRAM_DTYPE = np.dtype(f"<U{ORDER}")


@dataclass(frozen=True)
class NgramBatch:
    """Dictionary-encoded n-grams for a batch of texts, one ending at each character.

    Attributes:
        grams: the distinct n-grams, one row of code points each.
        numbers: for each character, the index of its n-gram in ``grams``.
        bounds: the start offset of each text's characters.
    """

    grams: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, batch: CharacterBatch) -> NgramBatch:
        """Extract n-grams from the words of a batch, left-padding each text with spaces."""
        in_word = batch.classes >= MARK
        is_target = in_word | np.roll(in_word, 1)
        keep_mask = is_target.copy()
        keep_mask[batch.bounds[:, None] - np.arange(1, ORDER)] = True
        code_points = np.where(in_word, batch.codes, _SPACE)[keep_mask]
        starts = np.flatnonzero(is_target[keep_mask]) - (ORDER - 1)
        gram_ids, unique_indices = factorise(window_hashes(code_points, ORDER)[starts])
        grams = code_points[starts[unique_indices, None] + np.arange(ORDER)]
        return cls(
            grams, gram_ids, np.searchsorted(np.flatnonzero(is_target), batch.bounds)
        )


@dataclass(frozen=True)
class CharacterModel:
    """Interpolated character n-gram model.

    ``p(c | h) = shares[h c] + backoffs[h] * p(c | h without its first character)``.
    """

    shares: SortedLookupTable
    backoffs: SortedLookupTable

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of the last character of each n-gram."""
        probs = np.full(len(grams), 1 / ALPHABET)
        for start in reversed(range(ORDER)):
            probs *= self.backoffs.get(_hash_rows(grams[:, start:-1]), 1)
            probs += self.shares.get(_hash_rows(grams[:, start:]), 0)
        return -np.log2(probs).astype(np.float32)


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Count n-grams in ``label, text`` rows as ``label, gram, count``, aggregating each batch before the shuffle."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ngrams = NgramBatch.of(CharacterBatch(batch["text"].to_pylist()))
        label_ids, first_rows = factorise(batch["label_hash"].to_numpy())
        keys = (
            np.repeat(label_ids.astype(np.int64) << 32, np.diff(ngrams.bounds))
            | ngrams.numbers
        )
        keys, counts = np.unique(keys, return_counts=True)
        grams = pa.array(
            ngrams.grams.view(_NGRAM_DTYPE).ravel().tolist(), pa.string()
        ).take(keys & 0xFFFFFFFF)
        yield pa.record_batch(
            {
                "label": batch["label"].take(first_rows[keys >> 32]),
                "gram": grams,
                "count": counts,
            }
        )

    schema = f"label {texts.schema['label'].dataType.simpleString()}, gram string, count long"
    partial_counts = map_batches(
        texts.withColumn("label_hash", xxhash64("label")), count_batch, schema
    )
    return partial_counts.groupBy("label", "gram").agg(F.sum("count").alias("count"))


def estimate_models(
    counts: DataFrame, max_ngrams: int | None = None
) -> dict[str, CharacterModel]:
    """Estimate one model per language from materialised ``lang, gram, count`` rows.

    All n-grams are kept unless ``max_ngrams`` limits the combined size of the models. The largest models then drop
    their rarest n-grams, whose probability mass backs off to shorter contexts. Unigrams are always kept, even if
    they alone exceed the limit.
    """
    ngrams = _count_all_orders(counts).withColumn(
        "context", left("gram", F.length("gram") - 1)
    )
    discounted_prob = (col("count") - DISCOUNT) / F.sum("count").over(
        Window.partitionBy("lang", "context")
    )
    ngrams = ngrams.withColumn("share", discounted_prob)
    if max_ngrams is not None:
        ngrams = _prune_ngrams(ngrams, max_ngrams)
    table = ngrams.select("lang", "gram", "context", "share").toArrow()
    return {
        lang: _build_model(table.filter(pc.field("lang") == lang))
        for lang in sorted(table["lang"].unique().to_pylist())
    }


def _prune_ngrams(ngrams: DataFrame, max_ngrams: int) -> DataFrame:
    """Keep all unigrams, plus the top frequency tiers of higher-order n-grams that fit within ``max_ngrams``.

    The budget is allocated evenly across languages, and whatever a small model does not use goes to the others.
    """
    is_unigram = F.length("gram") == 1
    unigrams = ngrams.filter(is_unigram)
    higher_order = ngrams.filter(~is_unigram)
    higher_order = higher_order.withColumn("tier", floor(4 * log2("seen")))
    cumulative_size = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("tier"))
    )
    tiers = (
        higher_order.groupBy("lang", "tier").count().withColumn("size", cumulative_size)
    )
    # An unpartitioned window is safe here: each language has only a few dozen tiers.
    tiers = tiers.withColumn(
        "total", F.sum("count").over(Window.orderBy("size", "lang"))
    )
    retained_tiers = tiers.filter(col("total") <= max_ngrams - unigrams.count())
    return unigrams.unionByName(
        higher_order.join(retained_tiers, ["lang", "tier"], "left_semi").drop("tier")
    )


def _count_all_orders(counts: DataFrame) -> DataFrame:
    """Compute the raw frequency (``seen``) and Kneser-Ney ``count`` for n-grams of every order.

    Below the highest order, ``count`` is the continuation count: the number of distinct preceding characters.
    """
    suffixes = explode(
        array(*(right("gram", lit(length)) for length in range(2, ORDER + 1)))
    )
    raw_counts = (
        counts.withColumn("gram", suffixes)
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("seen"))
    )
    highest_order = raw_counts.filter(F.length("gram") == ORDER).withColumn(
        "count", col("seen")
    )
    lower_orders = raw_counts.groupBy("lang", substr("gram", lit(2)).alias("gram"))
    return highest_order.unionByName(
        lower_orders.agg(F.sum("seen").alias("seen"), count("*").alias("count"))
    )


def _build_model(ngrams: pa.Table) -> CharacterModel:
    ngrams = ngrams.sort_by("gram")
    gram_hashes, context_hashes = (
        _hash_rows(
            np.array(ngrams[column].to_pylist(), _NGRAM_DTYPE)
            .view("<u4")
            .reshape(-1, ORDER)
        )
        for column in ("gram", "context")
    )
    discounted_probs = ngrams["share"].to_numpy()
    unique_contexts, context_ids = np.unique(context_hashes, return_inverse=True)
    backoffs = SortedLookupTable(
        unique_contexts,
        (1 - np.bincount(context_ids, discounted_probs)).astype(np.float32),
    )
    return CharacterModel(
        SortedLookupTable.of(gram_hashes, discounted_probs.astype(np.float32)), backoffs
    )


def _hash_rows(code_points: np.ndarray) -> np.ndarray:
    """Hash each row. Trailing zero padding does not affect the hash."""
    return code_points @ np.cumprod(np.full(code_points.shape[1], HASH_BASE))
