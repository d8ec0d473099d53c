"""Skew-aware lookup joins, for data where a single join key may account for a third of the rows.

Spark's built-in skew handling uses compressed sizes, and rows with the same key compress so well that skew often
goes undetected. Spark also can't estimate the size of a derived table, so this module uses row counts instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from aftercare.session import create_local_df, get_shuffle_partitions

# Maximum number of keys to broadcast or hash in one task: about 75 MB for a narrow stay or patient table.
MAX_KEYS_IN_MEMORY = 1_000_000

# Skewed keys are salted into buckets of about a quarter of an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 4

_SAMPLE_ROWS_PER_BUCKET = 100


@dataclass(frozen=True)
class Lookup:
    """A narrow lookup ``table`` with one row per ``key``.

    ``sized_by`` is a table that is cheaper to count and gives an upper bound on the row count.
    """

    table: DataFrame
    key: str
    sized_by: DataFrame | None = None

    def join(
        self,
        rows: DataFrame,
        spread_by: str,
        how: str = "inner",
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``rows`` to the lookup table, broadcasting the table if it is small.

        Otherwise both sides are shuffled. Skewed keys are then salted using the ``spread_by`` column, and their
        lookup rows are replicated to each salt bucket. Skew is detected from a sample of ``keys_from``, the raw
        source table of ``rows``. Sampling only affects partitioning, never the result.
        """
        if self._is_small:
            return rows.join(broadcast(self.table), self.key, how)
        spark, key = rows.sparkSession, self.key
        total_buckets = SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
        keys = (rows if keys_from is None else keys_from).select(key)
        skewed_keys = _find_skewed_keys(
            keys if how == "left" else keys.dropna(), keys.count(), total_buckets
        )
        if not skewed_keys:
            return rows.join(self._hashed_if_possible(self.table), key, how)

        bucket_counts = broadcast(
            create_local_df(spark, skewed_keys, f"{keys.schema.toDDL()}, _pieces int")
        )
        num_buckets = when(isnull(key), total_buckets).otherwise(
            coalesce("_pieces", lit(1))
        )
        # A retried task keeps its partition id, so each row gets the same salt as before.
        salt = pmod(F.hash(spark_partition_id(), spread_by), num_buckets)
        salted = rows.join(bucket_counts, key, "left").withColumn("_piece", salt)
        replicated = self.table.join(bucket_counts, key, "left").withColumn(
            "_piece", explode(sequence(lit(0), num_buckets - 1))
        )
        joined = salted.drop("_pieces").join(
            self._hashed_if_possible(replicated.drop("_pieces")), [key, "_piece"], how
        )
        return joined.drop("_piece")

    def thin_out(self, rows: DataFrame) -> DataFrame:
        """Drop unmatched ``rows`` if the table can be broadcast. Use before expensive work and a :meth:`join`."""
        return (
            rows.join(broadcast(self.table), self.key, "left_semi")
            if self._is_small
            else rows
        )

    def _hashed_if_possible(self, table: DataFrame) -> DataFrame:
        """Hint a shuffle hash join if each partition's keys fit in memory, to avoid sorting the larger side."""
        fits_in_memory = self._key_count <= MAX_KEYS_IN_MEMORY * get_shuffle_partitions(
            table.sparkSession
        )
        return table.hint("shuffle_hash") if fits_in_memory else table

    @property
    def _is_small(self) -> bool:
        broadcast_enabled = not self.table.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        return broadcast_enabled and self._key_count <= MAX_KEYS_IN_MEMORY

    @cached_property
    def _key_count(self) -> int:
        return (self.table if self.sized_by is None else self.sized_by).count()


def build_key_filter(
    batch: DataFrame, key: str, spread_by: str | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps rows whose ``key`` is in ``batch``, broadcasting small key sets to avoid a shuffle."""
    lookup = Lookup(batch.select(key).distinct(), key)
    return lambda df: lookup.join(df, spread_by or key, "left_semi")


def _find_skewed_keys(keys: DataFrame, total: int, total_buckets: int) -> list[Row]:
    """Return the keys estimated to need multiple buckets of ``total / total_buckets`` rows, with their bucket counts."""
    if total == 0:
        return []
    sample_size = min(total, _SAMPLE_ROWS_PER_BUCKET * total_buckets)
    num_buckets = ceil(count("*") * total_buckets / sample_size).alias("pieces")
    return (
        keys.sample(sample_size / total, seed=0)
        .groupBy(*keys.columns)
        .agg(num_buckets)
        .filter("pieces > 1")
        .collect()
    )
