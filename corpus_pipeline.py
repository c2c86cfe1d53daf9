"""Convert a raw corpus to token ids: filter by language, deduplicate, decontaminate, then tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents.parquet`` and
``benchmark.parquet``, and processes the full output of the previous stage. The four filters return rows unchanged
and preserve all input columns, regardless of name. Nulls outside ``text`` never affect filtering, long texts are
not truncated, and empty input produces empty output.

Run it with ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from starloom.llm.bpe import Tokenizer
from starloom.llm.corpus import read_table, sanitise_text
from starloom.llm.decontamination import drop_contaminated
from starloom.llm.exact_dedup import drop_exact_duplicates
from starloom.llm.language_id import drop_unidentified
from starloom.llm.near_dedup import drop_near_duplicates
from starloom.session import build_session
from starloom.sources.scratch import materialise


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language learned from the corpus."""
    return drop_unidentified(docs)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the lowest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one lowest-id row per cluster at 80 percent five-word shingle similarity. Texts without words are kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains a benchmark item, including duplicates. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to the text).

    Null or empty text produces no tokens. Existing columns with these names are overwritten.
    """
    tokenizer = Tokenizer(spark)
    encoded_df = docs.withColumn("token_ids", tokenizer.encode("text"))
    checks = {
        "n_tokens": size("token_ids").cast("long"),
        "round_trip": tokenizer.decode("token_ids") == sanitise_text(),
    }
    return encoded_df.withColumns(checks).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_distinct_texts),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
