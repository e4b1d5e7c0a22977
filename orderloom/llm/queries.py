"""Queries that run each operator over its full input table in a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `pages` (page_id, url, html), each as `<name>.parquet`. Vocabularies are read from
`tokenizer_dir`, which defaults to the environment variable TOKENIZER_DIR.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    btrim,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    substring,
    to_json,
    zeroifnull,
)

from orderloom.llm import bpe, quality
from orderloom.llm.decontamination import split_items, with_leaks
from orderloom.llm.html_extraction import train_extractor
from orderloom.llm.language import train_language_model
from orderloom.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from orderloom.llm.sampling import assign_fold
from orderloom.llm.secrets import SecretScanner, train_secret_scanner
from orderloom.llm.starter_findings import generate_starter_findings
from orderloom.llm.token_files import TokenizerSpec, read_token_files, write_token_files
from orderloom.llm.toxicity import ToxicityModel, train_toxicity
from orderloom.llm.unigram import UnigramVocabulary
from orderloom.sources.filesystem import Folder, escape_glob
from orderloom.sources.scratch import materialize, new_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents and labels in `data_dir`, holding out a fifth of the labels."""
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_toxicity(docs_df, labels_df.filter(assign_fold("doc_id", 5) != 0))


def build_secret_scanner(spark: SparkSession, data_dir: str) -> SecretScanner:
    """Train a secret scanner on the starter findings, plus the `reviewed_findings` table if it exists."""
    findings_df = generate_starter_findings(spark)
    if Folder(spark, data_dir).holds("reviewed_findings.parquet"):
        findings_df = findings_df.union(
            read_table(spark, data_dir, "reviewed_findings").select(
                *findings_df.columns
            )
        )
    return train_secret_scanner(findings_df)


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.BpeVocabulary:
    return bpe.BpeVocabulary.from_rank_file(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. Labels of `held_out` documents are excluded from training."""
    docs_df = read_table(spark, data_dir, "documents")
    score = build_toxicity_model(spark, data_dir).score("text")
    scored_df = docs_df.select(
        "doc_id",
        (assign_fold("doc_id", 5) == 0).alias("held_out"),
        score.alias("score"),
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation under the 32k SentencePiece vocabulary."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return read_table(spark, data_dir, "documents").select(
        "doc_id", vocabulary.count_tokens("text").alias("n_tokens")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every candidate secret with the random forest's prediction. Only a prefix of each value is exposed."""
    findings_df = build_secret_scanner(spark, data_dir).scan(
        read_table(spark, data_dir, "documents"), path_column="source"
    )
    preview_columns = [
        length("value").alias("length"),
        substring("value", 1, 4).alias("begins_with"),
    ]
    return findings_df.select(
        "doc_id", "start", *preview_columns, "probability", "is_secret"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics for every document and apply cutoffs that bound false rejections per language."""
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    stats_df = docs_df.select(
        "doc_id",
        col("lang").alias("stratum"),
        quality.compute_text_stats("text").alias("counts"),
    )
    stats_df = materialize(stats_df.select("doc_id", "stratum", "counts.*"))
    result_df = quality.calibrate(
        stats_df.join(labels_df.select("doc_id", "quality"), "doc_id")
    ).judge(stats_df)
    return result_df.select(
        "doc_id", *quality.COUNTS[:5], "base_failed", "kept", "failed_rules"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's nearest language, flagging it as `rejected` if the match is too weak."""
    docs_df = read_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 3) == 1
    prediction = train_language_model(docs_df.filter(~held_out)).identify("text")
    return docs_df.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        col("found.nearest_lang").alias("lang_pred"),
        col("found.similarity").alias("score"),
        (col("found.lang") != col("found.nearest_lang")).alias("rejected"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages_df = read_table(spark, data_dir, "pages")
    extracted_df = pages_df.select(
        "page_id", "url", train_extractor(pages_df).extract("html").alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles overlap by 80% or more. The lowest id of each group is `kept`."""
    groups_df = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )
    return groups_df.withColumn("kept", col("doc_id") == col("component_id"))


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to binary token files in scratch space and read back each document's offset and checksum."""
    tokenizer = TokenizerSpec.from_file(
        get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), output_dir, tokenizer)
    tokens_df = read_token_files(spark, output_dir, as_bytes=True)
    n_tokens = (octet_length("ids") / 4).cast("long")
    return tokens_df.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, returning digests of its token ids and decoded bytes."""
    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    # to_json joins the ids with commas without casting each one to a string.
    ids_csv = btrim(to_json("ids").cast("binary"), lit(b"[]"))
    metrics = {"n_tokens": size("ids").cast("long"), "ids_sha256": sha2(ids_csv, 256)}
    encoded_df = bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary
    ).withColumns(metrics)
    decoded_df = bpe.decode(encoded_df, vocabulary)
    return decoded_df.select(
        "doc_id", "n_tokens", "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `contaminated` flag, its matching benchmark items and the maximum of each metric."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    metrics = ("score", "question_overlap", "answer_overlap", "longest_run")
    return with_leaks(docs_df, split_items(benchmark_df)).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        *(zeroifnull(array_max(f"leaks.{name}")).alias(name) for name in metrics),
    )
