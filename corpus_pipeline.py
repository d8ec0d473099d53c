"""Pipeline that converts raw documents into token IDs for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage, with texts of any length. All stages but the last preserve the input columns.
Handling of nulls, blank texts, ties and duplicate rows is documented per stage. Every stage accepts extra columns and
returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aftercare.llm.decontamination import decontaminate
from aftercare.llm.mixing import mix_sources
from aftercare.llm.near_dedup import drop_near_duplicates
from aftercare.llm.quality_classifier import filter_by_classifier
from aftercare.llm.queries import TRAINING_MIX, export_tokens, read_corpus_table
from aftercare.llm.staging import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and those classified as low quality or toxic. Duplicates are all kept or all dropped."""
    return filter_by_classifier(docs, read_corpus_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents linked by ID or 80% five-word shingle overlap, keeping the smallest ID (nulls last)."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and strip benchmark passages from the rest. Rows with no match are unchanged."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Rows with no words are dropped."""
    return mix_sources(docs, TRAINING_MIX)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to ORC, including duplicates and null texts, and return each row's location and checksum."""
    return export_tokens(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("source_mix", mix_to_target_weights),
    ("token_files", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
