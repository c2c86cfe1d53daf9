"""Spark jobs that run each corpus operator on a directory of Parquet tables (documents, labels and benchmark)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, sha2, size

from starloom.llm.bpe import Tokenizer, pack_token_ids
from starloom.llm.corpus import broadcast_if_small, read_table, sanitise_text
from starloom.llm.decontamination import flag_contaminated
from starloom.llm.exact_dedup import DigestIndex
from starloom.llm.hyperminhash import SimilarityRule
from starloom.llm.language_id import LanguageIdentifier
from starloom.llm.near_dedup import find_near_duplicates
from starloom.llm.personal_data import BASE_RECOGNISERS, find_personal_data_spans
from starloom.llm.secret_scan import BASE_RULES, find_secrets
from starloom.llm.sharding import ShardTree, assign_shards
from starloom.llm.spans import build_span_report
from starloom.llm.toxicity import THRESHOLD, ToxicityModel


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, such as addresses, card numbers and phone numbers."""
    spans = read_table(spark, data_dir, "documents").select(
        "doc_id", find_personal_data_spans("text").alias("spans")
    )
    return build_span_report(
        spans, [recogniser.kind for recogniser in BASE_RECOGNISERS]
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot across 16 shards, and its shard after adding a 17th."""
    tree = ShardTree.regular(regions=2, racks=2, shards=4)
    text = sanitise_text()
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(doc_metadata, tree).withColumn(
        "grown_shard", tree.grown().shard_of("doc_id")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace."""
    return (
        DigestIndex.temporary(spark)
        .add(read_table(spark, data_dir, "documents"))
        .drop("row_key")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    train_labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "toxic")
    )
    model = ToxicityModel.fit(
        docs.select("doc_id", "text").join(broadcast_if_small(train_labels), "doc_id")
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and rejection flag, holding out a fifth of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    prediction = LanguageIdentifier.fit(docs.filter(~held_out)).identify("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    ).select(
        "doc_id",
        "held_out",
        col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        "verdict.rejected",
        "verdict.cross_entropy",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of passwords, access keys, tokens and long hexadecimal strings in each document."""
    return build_span_report(
        find_secrets(read_table(spark, data_dir, "documents")),
        [rule.kind for rule in BASE_RULES],
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = Tokenizer(spark)
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(pack_token_ids("ids"), 256).alias("ids_sha256"),
        sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component (word-bigram Jaccard similarity >= 0.8)."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityRule(shingle_words=2)
    ).drop("row_key")


def _assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold by the CRC-32 of its id as a decimal string. Null ids go to fold 0."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds, lit(0)
    )
