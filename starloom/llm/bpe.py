"""Byte-level BPE encoding and decoding.

A batch of texts is pre-tokenized into words, and each distinct word is encoded once. Short words share one
contiguous array of token ids, with a parallel array holding the merge rank of each adjacent pair. Every iteration
finds the lowest-ranked pair in each word, merges it and updates the two neighbouring ranks. Since that is quadratic
in word length, long words apply the same merges using a heap.
"""

from __future__ import annotations

import heapq
import json
import os
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from starloom.llm.arrays import SortedLookupTable, lengths_to_offsets
from starloom.llm.corpus import sanitise_text
from starloom.llm.workers import batch_udf

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
SHORT_WORD_BYTES = 64

# Byte-level pre-tokenization pattern: contractions, letters, digits, other symbols, whitespace.
_WORD = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_NO_MERGE = 2**31 - 1


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables loaded from a tokenizer file. Their size depends only on the file, not on the corpus.

    Attributes:
        tokens: the bytes of each token id.
        byte_ids: the token id of each single byte.
        ranks: the rank of each mergeable pair, keyed by ``left id << 32 | right id``.
        merged_ids: the token id produced by each merge, indexed by rank.
        specials: the id of each special token, which is recognised wherever its text occurs.
    """

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    ranks: SortedLookupTable
    merged_ids: np.ndarray
    specials: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a byte-level BPE file in the ``tokenizers`` library's format, by default from ``$TOKENIZER_DIR``."""
        config = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        byte_decoder = _bytes_by_symbol()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        specials = {token["content"]: token["id"] for token in config["added_tokens"]}
        tokens = {
            idx: bytes(map(byte_decoder.get, token))
            for token, idx in vocab.items()
            if token not in specials
        }
        tokens |= {idx: content.encode() for content, idx in specials.items()}
        pair_keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        return cls(
            pa.array(
                [tokens.get(idx, b"") for idx in range(max(tokens) + 1)], pa.binary()
            ),
            np.array(
                [
                    vocab[symbol]
                    for symbol in sorted(byte_decoder, key=byte_decoder.get)
                ],
                np.int64,
            ),
            SortedLookupTable.of(pair_keys, np.arange(len(merges))),
            np.array([vocab[left + right] for left, right in merges], np.int64),
            specials,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each non-null text as a list of token ids."""
        phrases, text_offsets = _split_phrases(texts)
        encoded = phrases.dictionary_encode()
        words = [
            self._words(phrase)
            for phrase in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        phrase_offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        phrase_ids = _concat_lists(
            self._word_ids(pa.array(list(chain.from_iterable(words)), pa.string())),
            phrase_offsets,
        )
        return _concat_lists(phrase_ids.take(encoded.indices), text_offsets)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        flat_ids = pc.fill_null(ids.flatten(), -1).to_numpy()
        tokens = pc.fill_null(
            self.tokens.take(
                pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
            ),
            b"",
        )
        data, token_offsets = _get_bytes_and_offsets(tokens)
        offsets = token_offsets[
            lengths_to_offsets(pc.fill_null(ids.value_lengths(), 0).to_numpy())
        ]
        texts = (
            data[start:end].tobytes().decode(errors="replace")
            for start, end in zip(offsets, offsets[1:])
        )
        return pa.array(list(texts), pa.string())

    def _words(self, phrase: str) -> list[str]:
        for special in self.specials:
            if special in phrase:
                pieces = regex.split(
                    r"(\L<specials>)", phrase, specials=list(self.specials)
                )
                words = (
                    [piece] if piece in self.specials else _WORD.findall(piece)
                    for piece in pieces
                )
                return list(chain.from_iterable(words))
        return _WORD.findall(phrase)

    def _word_ids(self, words: pa.StringArray) -> pa.ListArray:
        encoded = words.dictionary_encode()
        unique_words = encoded.dictionary
        is_special = pc.is_in(
            unique_words, pa.array(list(self.specials), pa.string())
        ).to_numpy(zero_copy_only=False)
        is_special_or_long = is_special | (
            pc.binary_length(unique_words).to_numpy() > SHORT_WORD_BYTES
        )
        special_or_long_ids = [
            (
                [self.specials[word]]
                if word in self.specials
                else self._merge_long_word(word.encode())
            )
            for word in unique_words.filter(is_special_or_long).to_pylist()
        ]
        short_ids = self._merge_short_words(unique_words.filter(~is_special_or_long))
        ids = pa.concat_arrays(
            [short_ids, pa.array(special_or_long_ids, short_ids.type)]
        )
        inverse_order = np.argsort(np.argsort(is_special_or_long, kind="stable"))
        return ids.take(inverse_order[encoded.indices.to_numpy()])

    def _merge_short_words(self, words: pa.StringArray) -> pa.ListArray:
        data, word_offsets = _get_bytes_and_offsets(words)
        ids = self.byte_ids[data]
        lengths = np.diff(word_offsets)
        ranks = self._pair_ranks(ids, np.roll(ids, -1))
        ranks[word_offsets[1:] - 1] = _NO_MERGE
        # Track each token's byte offset. Writing a fully merged word's ids at these offsets preserves their order.
        offsets = np.arange(len(ids))
        output_ids = np.full(len(ids), -1, np.int32)
        while len(lengths):
            starts = lengths_to_offsets(lengths)[:-1]
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), starts
            )
            can_merge = best_pairs >> 32 != _NO_MERGE
            is_active = np.repeat(can_merge, lengths)
            output_ids[offsets[~is_active]] = ids[~is_active]

            pos = best_pairs[can_merge] & 0xFFFFFFFF
            starts = starts[can_merge]
            lengths = lengths[can_merge]
            ids[pos] = self.merged_ids[ranks[pos]]
            ranks[pos] = _NO_MERGE
            pos_with_next = pos[pos + 2 < starts + lengths]
            pos_with_prev = pos[pos > starts]
            ranks[pos_with_next] = self._pair_ranks(
                ids[pos_with_next], ids[pos_with_next + 2]
            )
            ranks[pos_with_prev - 1] = self._pair_ranks(
                ids[pos_with_prev - 1], ids[pos_with_prev]
            )
            is_active[pos + 1] = False
            ids = ids[is_active]
            ranks = ranks[is_active]
            offsets = offsets[is_active]
            lengths = lengths - 1
        return pa.ListArray.from_arrays(
            lengths_to_offsets(output_ids >= 0)[word_offsets],
            output_ids[output_ids >= 0],
        )

    def _merge_long_word(self, word: bytes) -> list[int]:
        rank_by_pair = self._rank_by_pair
        ids = [*self.byte_ids[np.frombuffer(word, np.uint8)].tolist(), -1]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids) - 1))

        def get_rank(left: int) -> int | None:
            return (
                rank_by_pair.get(ids[left] << 32 | ids[next_pos[left]])
                if ids[left] >= 0
                else None
            )

        heap = sorted(
            rank << 32 | pos
            for pos in range(len(word))
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if get_rank(pos) == rank:
                right = next_pos[pos]
                ids[pos], ids[right] = int(self.merged_ids[rank]), -1
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                for left in (prev_pos[pos], pos):
                    if (rank := get_rank(left)) is not None:
                        heapq.heappush(heap, rank << 32 | left)
        return [token_id for token_id in ids if token_id >= 0]

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.ranks.get(left << 32 | right, _NO_MERGE)

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self.ranks.keys.tolist(), self.ranks.values.tolist()))


class Tokenizer:
    """Column functions backed by a vocabulary that is broadcast once to each executor.

    Rows are processed independently and no other column is touched, so duplicate rows get identical results and an
    empty DataFrame stays empty.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary.load(path))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, without truncation or padding. Null or empty text yields an empty array.

        When pairs tie in rank, the leftmost is merged first.
        """
        vocabulary = self._vocabulary
        return batch_udf(
            lambda texts: vocabulary.value.encode(texts), "array<int>", once=True
        )(sanitise_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, including special tokens.

        A null array is treated as empty, null or unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        vocabulary = self._vocabulary
        return batch_udf(lambda id_lists: vocabulary.value.decode(id_lists), "string")(
            ids
        )


def pack_token_ids(ids: Column | str) -> Column:
    """Serialise an array of ids as little-endian uint32 values, the token file format. Null is treated as empty."""

    def pack(id_lists: pa.ListArray) -> pa.Array:
        flat_ids = id_lists.flatten().to_numpy().astype("<u4")
        offsets = lengths_to_offsets(
            pc.fill_null(id_lists.value_lengths(), 0).to_numpy()
        )
        return pa.array(
            [flat_ids[start:end].tobytes() for start, end in zip(offsets, offsets[1:])],
            pa.binary(),
        )

    return batch_udf(pack, "binary")(ids)


def _split_phrases(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space next to a visible ASCII character. Return the phrases and per-text offsets.

    No word spans a split point, and phrases repeat so often that deduplicating them saves most of the regex work.
    """
    data, text_offsets = _get_bytes_and_offsets(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    phrases = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return phrases, np.searchsorted(offsets, text_offsets)


def _get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _concat_lists(lists: pa.ListArray, segment_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists within each segment."""
    return pa.ListArray.from_arrays(lists.offsets.take(segment_offsets), lists.values)


def _bytes_by_symbol() -> dict[str, int]:
    """Map vocabulary symbols to bytes. Printable bytes represent themselves; the rest use code points from 256 up."""
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    non_printable = sorted(set(range(0x100)).difference(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel"),
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(model.get(option) for option in model_options),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(" " in token["content"] for token in config["added_tokens"]),
    ]
    if any(unsupported):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
