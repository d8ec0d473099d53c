"""Column expressions and helpers shared by the document operators."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    xxhash64,
)

from aftercare.functions.sql import quoted
from aftercare.sources.files import Files

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"

# 96-bit composite key (two hashes of ID and text) that identifies documents even when IDs are null or duplicated.
KEY = ["key", "key_check"]
KEY_SCHEMA = "key long, key_check int"

_SMALL_BYTES_PER_CORE = 32 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def document_key() -> list[Column]:
    """Build the :data:`KEY` columns. Rows with the same ID and text get the same key."""
    return [
        xxhash64("doc_id", "text").alias("key"),
        F.hash("doc_id", "text").alias("key_check"),
    ]


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def text_as_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(f"{NON_SPACE}+"), 0)


def pack_row(docs: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's temporary columns."""
    return struct(*map(quoted, docs.columns)).alias("row")


def unpack_row(df: DataFrame, new_text: Column | None = None) -> DataFrame:
    """Restore the columns packed by :func:`pack_row`. A non-null ``new_text`` updates ``text`` and ``n_chars``."""
    schema = df.schema["row"].dataType
    updates = (
        {} if new_text is None else {"text": new_text, "n_chars": length(new_text)}
    )
    columns = {name: col("row")[name] for name in schema.names}
    for name in updates.keys() & columns.keys():
        columns[name] = coalesce(
            updates[name].cast(schema[name].dataType), columns[name]
        )
    return df.select(*(column.alias(name) for name, column in columns.items()))


def total_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def use_small_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes unless already configured, since each task holds several copies."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is a few small files; otherwise return it unchanged."""
    spark = docs.sparkSession
    paths = docs.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(paths) < n_cores:
        return docs
    input_bytes = sum(
        file.size for path in paths for file in Files(spark).data_files(unquote(path))
    )
    return (
        docs.repartition(n_cores, "doc_id")
        if input_bytes <= n_cores * _SMALL_BYTES_PER_CORE
        else docs
    )
