"""Preprocessing pipeline that converts raw documents into token ids for training.

Each stage takes a session, the previous stage's output, and the data directory containing `labels` and `benchmark`.
Every stage except the last preserves its input columns, including any extra ones. Documents with null or empty text
pass every filter and produce no tokens; an empty input table produces an empty result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from orderloom.llm import bpe
from orderloom.llm.decontamination import drop_contaminated, split_items
from orderloom.llm.near_duplicates import drop_near_duplicates
from orderloom.llm.queries import (
    load_multilingual_vocabulary,
    read_table,
    build_secret_scanner,
    build_toxicity_model,
)
from orderloom.llm.secrets import REDACTION
from orderloom.llm.toxicity import drop_toxic
from orderloom.session import build_session
from orderloom.sources.scratch import materialize, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.5, using a model trained on the labels in `sf_dir`."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles overlap by at least 80%, keeping the lowest id per group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with an item from the benchmark in `sf_dir`."""
    return drop_contaminated(docs, split_items(read_table(spark, sf_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars` for documents containing the redaction marker. No rows are dropped."""
    redacted_df = build_secret_scanner(spark, sf_dir).redact(docs, path_column="source")
    n_chars = when(col("text").contains(REDACTION), length("text")).otherwise(
        col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with byte-level BPE, returning `doc_id`, the token `ids` and the token count `n_tokens`."""
    return bpe.encode(docs, load_multilingual_vocabulary()).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", redact_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="new folder to write doc_id, ids and n_tokens to as Parquet"
    )
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
