"""Materialization of intermediate tables, and joins for skewed data where one key may hold a third of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from aftercare.session import MAX_BROADCAST_ROWS, get_shuffle_partitions
from aftercare.sources.files import Files

# Keys with at most this many rows are never salted.
MIN_ROWS_PER_SALT = 128

_SALTS_PER_PARTITION = 4
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary table in shared storage and read it back, so the result survives executor loss.

    Upstream shuffle files are cleaned up immediately, so a multi-step job only needs disk space for one step at a time.
    The table is deleted when the application ends.
    """
    spark = df.sparkSession
    path = f"{Files(spark).new_temporary_folder()}/table"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        df.write.parquet(path, mode="errorifexists", compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    salt_by: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting hot keys by ``salt_by`` to spread their rows across tasks.

    If ``lookup`` was aggregated from ``rows``, it can supply per-key row counts in an ``n_rows`` column; otherwise
    they are computed here. Only the hottest keys are broadcast, four per shuffle partition, so no other key
    fills more than a quarter of an average partition.
    """
    max_hot_keys = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    key_counts = (
        lookup
        if "n_rows" in lookup.columns
        else rows.groupBy(on).agg(count("*").alias("n_rows"))
    )
    hot_keys = key_counts.select(on, "n_rows").filter(col("n_rows") > MIN_ROWS_PER_SALT)
    hot_keys = hot_keys.orderBy(desc("n_rows"), on).limit(max_hot_keys)
    rows_per_salt = greatest(
        F.sum("n_rows").over(Window.partitionBy()) / max_hot_keys,
        lit(MIN_ROWS_PER_SALT),
    )
    salt_counts = broadcast(
        hot_keys.select(on, ceil(col("n_rows") / rows_per_salt).alias("_pieces"))
    )

    n_salts = coalesce("_pieces", lit(1))
    salted = rows.join(salt_counts, on, "left").withColumn(
        "_piece", pmod(xxhash64(salt_by), n_salts)
    )
    replicated = lookup.join(salt_counts, on, "left").withColumn(
        "_piece", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_pieces")
        .join(replicated.drop("_pieces", "n_rows"), [on, "_piece"], how)
        .drop("_piece")
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, on: str, salt_by: str | Column
) -> DataFrame:
    """Left join to a narrow, materialized per-group ``summary``, broadcasting it if small and salting otherwise."""
    if summary.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(summary.drop("n_rows")), on, "left")
    return salted_join(rows, summary, on, salt_by, "left")
