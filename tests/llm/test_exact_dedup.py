"""Tests for exact deduplication with the digest index: within a batch, across batches and after a crash."""

from __future__ import annotations

import pyarrow.parquet as pq

from starloom.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from starloom.llm.queries import exact_duplicate_groups
from starloom.llm.statements import EXACT_DUPLICATE_GROUPS_SQL
from tests.llm.support import corpus, write_corpus_folder, read_sample_rows
from tests.support import to_multiset, create_dataframe, get_query_plan, connect_duckdb


def dedup_results(index, spark, rows):
    return to_multiset(
        index.add(corpus(spark, rows)).select("doc_id", "keep_id", "group_size", "kept")
    )


def test_duplicate_groups_match_reference_sql(spark, tmp_path, as_if_large):
    long_text = "long " * 400_000
    texts = [text for (text,) in read_sample_rows("sf0.001", "documents", "text")]
    texts += [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "a b",
        "ab",
        "a\tb",
        "a\u00a0b",
        "A b",
        "🙂 ",
        "  🙂",
        long_text,
        long_text + ".",
    ]
    folder = write_corpus_folder(tmp_path, enumerate([*texts, *["hot"] * 600]))
    result = exact_duplicate_groups(spark, folder)
    expected = connect_duckdb(folder).sql(EXACT_DUPLICATE_GROUPS_SQL)

    assert result.columns == expected.columns
    assert to_multiset(result) == to_multiset(expected.fetchall())


def test_indexed_documents_take_precedence_and_add_is_idempotent(spark, tmp_path):
    first_batch = [(5, "old"), (6, "o l d")]
    second_batch = [(1, "o  l  d"), (2, "new"), (3, "new")]
    expected = to_multiset([(1, 6, 1, False), (2, 2, 2, True), (3, 2, 2, False)])

    assert dedup_results(
        DigestIndex(spark, str(tmp_path), 3), spark, first_batch
    ) == to_multiset([(5, 6, 2, False), (6, 6, 2, True)])
    reopened = DigestIndex(spark, str(tmp_path))
    assert (
        dedup_results(reopened, spark, second_batch)
        == dedup_results(reopened, spark, second_batch)
        == expected
    )
    assert (
        reopened.buckets == 3
        and spark.read.parquet(str(tmp_path / "entries")).count() == 2
    )
    assert not [table for table in spark.catalog.listTables() if "digest" in table.name]


def test_retry_completes_partial_batch_and_compaction_writes_one_sorted_file_per_bucket(
    spark, tmp_path
):
    rows = [(n, f"text {n}") for n in range(60)]
    index = DigestIndex(spark, str(tmp_path / "index"), 2)
    index.add(corpus(spark, rows[:25]))
    assert dedup_results(index, spark, rows) == to_multiset(
        (n, n, 1, True) for n in range(60)
    )

    index.compacted(str(tmp_path / "compact"))
    buckets = [
        pq.read_table(file)["text_sha256"].to_pylist()
        for file in tmp_path.glob("compact/entries/*.parquet")
    ]
    assert (
        len(buckets) == 2
        and sum(map(len, buckets)) == 60
        and all(bucket == sorted(bucket) for bucket in buckets)
    )


def test_anti_join_shuffles_only_incoming_batch(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    with index._as_table() as table:
        plan = get_query_plan(
            index._unseen(
                create_dataframe(spark, "text_sha256 string", [("a",), ("b",)]), table
            )
        )
    assert (
        "SortMergeJoin" in plan
        and "LeftAnti" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_keeps_one_complete_row_per_duplicate_group(spark):
    rows = [
        (1, "twice"),
        (1, "twice"),
        (2, "a"),
        (2, "b"),
        (3, "b "),
        (None, "a"),
        (None, "alone"),
        (4, None),
        (5, ""),
    ]
    docs = corpus(spark, rows)
    deduplicated = drop_exact_duplicates(docs)

    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        [(1, "twice"), (2, "a"), (3, "b "), (None, "alone"), (4, None)]
    )
    assert drop_exact_duplicates(corpus(spark, [])).isEmpty()
