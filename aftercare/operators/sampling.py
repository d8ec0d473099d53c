"""Deterministic sampling for quick experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from aftercare.session import broadcast_if_small


def sample_with_stratum_cap(
    df: DataFrame, key: str, stratum: str, share: float, cap: int, seed: int
) -> DataFrame:
    """Sample each row with probability ``share``, keeping the ``cap`` lowest random draws per stratum.

    Each draw is a hash of the row's key, so it doesn't depend on row order, file layout or task retries.
    Draws are pre-filtered so that only about twice the cap are ranked, regardless of stratum size.
    """
    uniform_draw = shiftrightunsigned(xxhash64(key, lit(seed)), 11) / float(2**53)
    sampled = df.withColumn("_draw", uniform_draw).filter(col("_draw") < share)
    # The expected number of draws below this bound exceeds ``cap`` by more than 25 standard deviations.
    bounds = sampled.groupBy(stratum).agg(
        (share * (2 * cap + 1_000) / count("*")).alias("_bound")
    )
    return (
        sampled.join(broadcast_if_small(bounds), stratum)
        .filter("_draw <= _bound")
        .withColumn(
            "_place",
            row_number().over(Window.partitionBy(stratum).orderBy("_draw", key)),
        )
        .filter(col("_place") <= cap)
        .select(*df.columns)
    )
