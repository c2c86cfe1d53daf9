"""Tests for byte-level BPE, using the tokenizers library as the reference implementation."""

from __future__ import annotations

import os
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.bpe import DEFAULT_VOCABULARY, SHORT_WORD_BYTES, Tokenizer, Vocabulary
from starloom.llm.queries import token_digests
from tests.llm.support import corpus, write_corpus_folder, sha256_hex, read_sample_rows
from tests.support import to_multiset, create_dataframe

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u3000'!1é語🙂\0",
    "  ",
    "'s",
    "'LL",
    "aa",
    "the",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(str(TOKENIZER_DIR / DEFAULT_VOCABULARY))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def reference_token_ids(library, texts):
    return [library.encode(text or "", add_special_tokens=False).ids for text in texts]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS)
            | st.characters(exclude_categories=["Cs", "Cn"])
        ).map("".join)
    )
)
def test_encode_matches_reference_and_round_trips(library, vocabulary, texts):
    ids = vocabulary.encode(pa.array(["cut off", *texts], pa.string())[1:])
    assert ids.to_pylist() == reference_token_ids(library, texts)
    assert vocabulary.decode(ids).to_pylist() == texts


def test_encode_handles_short_word_boundary_and_merge_rank_ties(library, vocabulary):
    rng = random.Random(1)
    lengths = [*range(1, 9), *range(SHORT_WORD_BYTES - 2, SHORT_WORD_BYTES + 3), 3000]
    texts = [
        "".join(rng.choices(letters, k=length))
        for length in lengths
        for letters in ("a", "-=", "theand", "éß語")
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_token_digests_match_reference(spark, library, tmp_path):
    texts = [text for (text,) in read_sample_rows("sf0.01", "documents", "text")]
    texts += [
        None,
        "",
        "twice",
        "twice",
        "a<|endoftext|> b",
        "ab" * 100_000,
        "many words " * 300_000,
    ]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            sha256_hex(library.decode(ids, False)),
        )
        for doc_id, ids in enumerate(reference_token_ids(library, texts))
    ]
    assert to_multiset(
        token_digests(spark, write_corpus_folder(tmp_path, enumerate(texts)))
    ) == to_multiset(expected)


def test_decode_matches_reference_for_edge_case_ids(spark, library):
    tokenizer = Tokenizer(spark)
    partial_char_ids = reference_token_ids(library, ["🙂"])[0][:1]
    ids_df = create_dataframe(
        spark,
        "ids array<int>",
        [(None,), ([],), ([64, None, -1, 10**6, 65],), ([*partial_char_ids, 64],)],
    )
    expected = [
        "",
        "",
        library.decode([64, 10**6, 65]),
        library.decode([*partial_char_ids, 64]),
    ]

    assert to_multiset(ids_df.select(tokenizer.decode("ids"))) == to_multiset(
        zip(expected)
    )
    assert corpus(spark, []).select(tokenizer.encode("text")).collect() == []


def test_load_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(TOKENIZER_DIR / "word_bpe_49k.json"))
