"""End-to-end tests for the corpus pipeline: each stage drops exactly the rows it is expected to."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.support import with_clashing_columns
from tests.support import create_arrow_table, to_multiset, create_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Syllables for two synthetic languages.
SYLLABLES = {
    "aa": "ka ri to mu ne sa ho yu".split(),
    "bb": "ble str ung eck isch orf".split(),
}


def generate_text(rng, lang, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def write_corpus(spark, folder, rows, items):
    with_clashing_columns(create_dataframe(spark, SCHEMA, rows)).write.parquet(
        str(folder / "documents.parquet")
    )
    pq.write_table(
        create_arrow_table(StructType.fromDDL("item_id long, text string"), items),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_each_stage_drops_expected_rows(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    clean = [
        (n, generate_text(rng, lang, 150), lang)
        for n, lang in enumerate(["aa", "bb"] * 80)
    ]
    clean += [
        (None, generate_text(rng, "aa", 50), None),
        (500, generate_text(rng, "bb", 100_000), None),
    ]
    item = generate_text(rng, "aa", 25)
    gibberish = "".join(rng.choices("qwxzvjp ", k=400))
    expected_drops = {
        "language_id": [
            (1000, gibberish, None),
            (1001, None, "aa"),
            (1002, "", "aa"),
            (1003, "12 34", None),
        ],
        "exact_dedup": [
            (2000, clean[0][1], "aa"),
            (2001, clean[1][1].replace(" ", "\n"), "bb"),
            clean[2],
        ],
        "near_dedup": [
            (3000, clean[4][1] + " kari", "aa"),
            (3001, clean[5][1].upper(), "bb"),
        ],
        "decontamination": [(4000, f"{generate_text(rng, 'aa', 90)} {item}", "aa")],
    }
    rows = [
        (*row, None, None)
        for group in (clean, *expected_drops.values())
        for row in group
    ]
    stage_inputs = {}

    def spy_on_stage(name, stage):
        return name, lambda session, docs, folder: stage(
            session, stage_inputs.setdefault(name, docs), folder
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    result = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, [(1, item)])
    )

    ids = [to_multiset(docs.select("doc_id")) for docs in stage_inputs.values()]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        to_multiset(row[:1] for row in group) for group in expected_drops.values()
    ]
    assert len({tuple(docs.dtypes) for docs in stage_inputs.values()}) == 1
    assert to_multiset(
        result.selectExpr(
            "doc_id", "round_trip AND n_tokens = size(token_ids) AND n_tokens > 0"
        )
    ) == to_multiset((doc_id, True) for doc_id, *_ in clean)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
