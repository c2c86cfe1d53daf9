"""Tests for detecting verbatim and re-parameterised benchmark leaks. The questions are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from starloom.llm.bloom import BloomFilter
from starloom.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from starloom.llm.queries import benchmark_contamination
from tests.llm.support import (
    corpus,
    generate_random_words,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import to_multiset, create_dataframe, sample_export_path

QUESTION = (
    "{0} walks {3} {5} to the lake with {1}. Then {2} turns back after {4} {5} because {6} forgot the bait. "
    "How far has {7} walked when {8} reaches the water?"
)
ITEM = QUESTION.format("Tom", "Mary", "Tom", 12, 3, "miles", "he", "Tom", "Mary")
REPHRASED = QUESTION.format(
    "Anna", "Bob", "Anna", "1,250.5", "seven", "km", "she", "Anna", "Bob"
)
SHORT_ITEM = "Which planet hums in flat keys?"
CASES = {
    "verbatim": (ITEM, True),
    "shouted": (re.sub(r"\W+", "!! ", ITEM.upper()), True),
    "long excerpt": (" ".join(ITEM.split()[5:19]), True),
    "word inserted": (ITEM.replace("turns back", "turns straight back"), True),
    "short item": (SHORT_ITEM, True),
    "new values": (REPHRASED, False),
    "new numbers in lower case": (
        ITEM.lower().replace("12 miles", "5 feet").replace("3 miles", "2 feet"),
        True,
    ),
    "mixed-up roles": (
        QUESTION.format("Anna", "Bob", "Carl", 5, 5, "km", "she", "Dora", "Anna"),
        None,
    ),
    "short excerpt": (" ".join(ITEM.split()[5:14]), None),
    "other question": (
        "Anna walks 5 km to the shop with Bob and buys 3 kg of flour for 4 euros.",
        None,
    ),
    "list of values": ("Anna Bob 1 2 3 4 5 6 7 8 9 Carl Dora 10 km 11 km", None),
}


def items(spark, rows):
    return with_clashing_columns(
        create_dataframe(spark, "item_id long, text string", rows)
    )


@pytest.fixture(scope="module")
def leaks(spark):
    docs = corpus(
        spark,
        [
            (doc_id, f"é🙂 intro: {text} so it goes")
            for doc_id, (text, _) in enumerate(CASES.values())
        ],
    )
    benchmark = [
        (1, ITEM),
        (2, SHORT_ITEM),
        (3, "Eve Fay 9 8 7 6 5 4 3 2 1 Gus Hal 20 kg 21 kg"),
        (4, "so it goes"),
    ]
    return {
        list(CASES)[row.doc_id]: row
        for row in find_leaks(docs, items(spark, benchmark)).collect()
    }


@pytest.mark.parametrize("case", CASES)
def test_detects_and_classifies_leaks(leaks, case):
    assert (leaks[case].verbatim if case in leaks else None) == CASES[case][1]


def test_leak_reports_span_and_coverage(leaks):
    leak = leaks["new values"]
    assert (leak.item_id, leak.start, leak.end) == (1, 10, 9 + len(REPHRASED))
    assert leak.coverage == leak.slot_consistency == 1
    assert (
        leaks["new numbers in lower case"].coverage
        == 1
        > 0.5
        > leaks["long excerpt"].coverage
    )


def test_detects_single_word_substitutions_across_item_lengths(spark):
    rng = random.Random(1)
    benchmark = {length: generate_random_words(rng, length) for length in range(5, 25)}
    variants = {
        100 * length
        + i: " ".join(["before", *words[:i], "changed", *words[i + 1 :], "after"])
        for length, words in benchmark.items()
        for i in range(length)
    }
    item_rows = [(length, " ".join(words)) for length, words in benchmark.items()]
    matches = find_leaks(
        corpus(spark, variants.items()), items(spark, item_rows)
    ).collect()

    assert len(matches) == len(variants)
    assert {(row.doc_id, row.item_id) for row in matches} == {
        (doc_id, doc_id // 100) for doc_id in variants
    }
    assert all(
        row.coverage == (row.item_id - 1) / row.item_id
        for row in matches
        if row.item_id <= 20
    )


def test_short_item_with_untyped_substitution_requires_coverage_and_consistent_slots(
    spark,
):
    question = "{} and {} rowed for about {} {} before {} asked {} for the map"
    texts = [
        question.format("Tom", "Mary", 12, "furlongs", "Tom", "Mary"),
        question.format("Anna", "Bob", 7, "leagues", "Anna", "Bob"),
        question.format("Anna", "Bob", 7, "km", "anna", "Bob"),
        question.format("Anna", "Bob", 7, "leagues", "Carl", "Anna"),
        "Tom and Mary rowed for about 12 furlongs before lunch and then slept until the evening",
    ]
    benchmark = items(
        spark, [(1, question.format("Tom", "Mary", 12, "miles", "Tom", "Mary"))]
    )
    matches = find_leaks(corpus(spark, enumerate(texts)), benchmark)
    assert to_multiset(matches.select("doc_id", "verbatim")) == to_multiset(
        [(0, False), (1, False), (2, False)]
    )


def test_sample_flags_match_ngram_overlap_reference(spark):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in read_sample_rows("sf0.01", "benchmark", "text")
        )
    )
    docs = read_sample_rows("sf0.01", "documents", "doc_id", "text")
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams)) for doc_id, text in docs
    ]
    flagged = benchmark_contamination(spark, sample_export_path("sf0.01")).select(
        "doc_id", "contaminated"
    )
    assert sum(flag for _, flag in expected) > 10 and to_multiset(
        flagged
    ) == to_multiset(expected)


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark, as_if_large):
    filler = " ".join(generate_random_words(random.Random(1), 200_000))
    variant = QUESTION.format("Ida", "Jon", "Ida", 8, 6, "yards", "she", "Ida", "Jon")
    clean = [(1, None), (2, ""), (3, filler), (None, "fine"), (5, "same id as a leak")]
    docs = corpus(
        spark,
        [
            *clean,
            (4, f"{filler} {ITEM}"),
            (5, ITEM),
            (5, ITEM),
            (None, f"{REPHRASED} {variant}"),
        ],
    )
    benchmark = items(spark, [(9, ITEM), (8, ITEM), (8, ITEM), (None, None), (7, "")])

    flags = flag_contaminated(docs, benchmark).select("doc_id", "n_items", "item_id")
    assert to_multiset(flags) == to_multiset(
        [
            *((doc_id, 0, None) for doc_id, _ in clean),
            *((n, 1, 8) for n in (4, 5, 5, None)),
        ]
    )
    assert to_multiset(drop_contaminated(docs, benchmark)) == to_multiset(
        corpus(spark, clean)
    )


def test_empty_inputs_produce_no_leaks(spark):
    assert drop_contaminated(corpus(spark, [(1, ITEM)]), items(spark, [])).count() == 1
    assert flag_contaminated(corpus(spark, []), items(spark, [(1, ITEM)])).isEmpty()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members, non_members = np.random.default_rng(1).integers(
        0, 2**64, (2, 20_000), np.uint64
    )
    bloom_filter = BloomFilter.of(
        create_dataframe(spark, "hash long", zip(members.view(np.int64).tolist())),
        "hash",
    )
    assert (
        len(bloom_filter.positions(members)) == 20_000
        and len(bloom_filter.positions(non_members)) < 5
    )
