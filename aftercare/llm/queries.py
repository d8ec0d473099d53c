"""Queries that run each operator on a corpus folder with production settings and return one row per document.

The folder contains ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. Texts and files are reported as
digests to make results easy to compare across runs or engines. Queries that can be expressed in SQL have an equivalent
``.sql`` file next to this module.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from aftercare.llm.corpus import text_or_empty, split_words
from aftercare.llm.decontamination import find_contamination
from aftercare.llm.line_dedup import find_duplicate_lines
from aftercare.llm.mixing import MixConfig, allocate_word_budget
from aftercare.llm.near_dedup import SimilarityConfig, group_near_duplicates
from aftercare.llm.pieces import get_tokenizer_path
from aftercare.llm.quality_classifier import classify_quality
from aftercare.llm.quality_rules import evaluate_rules
from aftercare.llm.substring_dedup import remove_repeated_passages
from aftercare.llm.suffix_dedup import remove_repeated_bytes
from aftercare.llm.token_counts import count_tokens
from aftercare.llm.token_files import ids_checksum, read_token_files, write_token_files
from aftercare.session import new_scratch_path

TRAINING_MIX = MixConfig(weights=(3, 1, 2), scale=1.5, max_epochs=2)
COUNTING_TOKENIZER = "word_bpe_49k.json"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def get_duckdb_sql(query_name: str) -> str:
    """Return the equivalent DuckDB SQL for the named query."""
    return Path(__file__).with_name(f"{query_name}.sql").read_text(encoding="utf-8")


def line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the lines removed from each document for being within edit distance 1 of an earlier line."""
    cleaned = find_duplicate_lines(read_corpus_table(spark, corpus_dir))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_removed",
        "removed_lines",
        _sha256(text_or_empty(), "kept"),
    )


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed a 2,048-token context."""
    counts = count_tokens(
        read_corpus_table(spark, corpus_dir), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return allocate_word_budget(read_corpus_table(spark, corpus_dir), TRAINING_MIX)


def quality_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's counts and whether it passes the thresholds for its language and source."""
    return evaluate_rules(read_corpus_table(spark, corpus_dir))


def quality_classifier(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's quality and toxicity using co-training, and report whether it is kept."""
    return classify_quality(
        read_corpus_table(spark, corpus_dir),
        read_corpus_table(spark, corpus_dir, "labels"),
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark, and which items it matches."""
    matches = find_contamination(
        read_corpus_table(spark, corpus_dir),
        read_corpus_table(spark, corpus_dir, "benchmark"),
    )
    item_cols = size("item_ids").cast("long").alias("n_items"), _sha256(
        array_join("item_ids", ","), "items"
    )
    return matches.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def suffix_array_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the bytes removed from each document as duplicate substrings of at least 200 bytes."""
    cleaned = remove_repeated_bytes(read_corpus_table(spark, corpus_dir))
    n_spans = size("removed_spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id", "n_bytes", "n_removed", n_spans, _sha256(col("kept"), "kept")
    )


def token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write a new dataset of token ids and report each document's offset and checksum."""
    return export_tokens(read_corpus_table(spark, corpus_dir))


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 80% similarity threshold on word bigrams."""
    return group_near_duplicates(
        read_corpus_table(spark, corpus_dir), SimilarityConfig(shingle_words=2)
    )


def substring_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the words removed from each document as duplicate passages of at least 35 words."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, corpus_dir))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256(array_join(split_words(col("text")), " "), "kept"),
    )


def export_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``docs`` as token ids to ``path`` (default: a new shared scratch path) and summarize each document."""
    spark = docs.sparkSession
    path = path or new_scratch_path(spark, "tokens")
    write_token_files(
        docs, path, get_tokenizer_path(TRAINING_TOKENIZER), END_OF_DOCUMENT
    )
    checksum = ids_checksum("token_ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def _sha256(content: Column, prefix: str) -> Column:
    return sha2(content, 256).alias(f"{prefix}_sha256")
