"""Skew-tolerant running aggregates (prefix scans) over groups of any size.

A window function processes each group in a single task. This module instead range-partitions rows into blocks
by group and sort order, so a large group spans many tasks. Each block is scanned independently and then
combined with the aggregate of its group's preceding blocks, which needs only one summary row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from aftercare.session import checkpoint, get_shuffle_partitions

# Groups up to this size always use a plain window, which avoids the range partitioning.
MAX_WINDOW_ROWS = 5_000

_BLOCK_COLUMN = "_block"

Order = Sequence[str | Column]


class _ScanAggregate(NamedTuple):
    """An aggregate function and a null-safe function that combines two of its partial results."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


_SUM = _ScanAggregate(F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right))
_MIN = _ScanAggregate(F.min, least)


def with_running_totals(
    df: DataFrame, groups: Sequence[str], order: Order, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_before``, the sum over the group's preceding rows, and ``<column>_total``.

    Intended for a few large groups, such as all scores of one split.
    """
    outputs = {f"{column}_before": column for column in columns}
    return _prefix_scan_by_blocks(df, groups, order, outputs, _SUM, with_totals=True)


def with_row_number(
    df: DataFrame, groups: Sequence[str], order: Order, output: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    counted = _prefix_scan(
        df.withColumn("_one", lit(1)),
        groups,
        order,
        {output: "_one"},
        _SUM,
        sized_by=df,
    )
    return counted.withColumn(output, zeroifnull(output) + 1).drop("_one")


def with_preceding_min(
    df: DataFrame,
    groups: Sequence[str],
    order: Order,
    column: str,
    output: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add the minimum non-null value of ``column`` over the group's preceding rows.

    ``sized_by`` is used to detect skew. It should be cheaper to read than ``df``, with similar or larger groups.
    """
    return _prefix_scan(
        df, groups, order, {output: column}, _MIN, df if sized_by is None else sized_by
    )


def _prefix_scan(
    df: DataFrame,
    groups: Sequence[str],
    order: Order,
    outputs: Mapping[str, str],
    scan_op: _ScanAggregate,
    sized_by: DataFrame,
) -> DataFrame:
    """Scan the largest groups by blocks and the rest with a window. Intended for many, mostly small groups.

    Isolating as many skewed groups as there are shuffle partitions ensures no other exceeds an average partition.
    """
    group_hash = xxhash64(*groups)
    large_groups = (
        sized_by.groupBy(group_hash.alias("group"))
        .count()
        .filter(col("count") > MAX_WINDOW_ROWS)
    )
    skewed_groups = large_groups.orderBy(desc("count")).take(
        get_shuffle_partitions(df.sparkSession)
    )
    if not skewed_groups:
        return _prefix_scan_by_window(df, groups, order, outputs, scan_op)
    is_skewed = group_hash.isin([row.group for row in skewed_groups])
    skewed_result = _prefix_scan_by_blocks(
        df.filter(is_skewed), groups, order, outputs, scan_op
    )
    return _prefix_scan_by_window(
        df.filter(~is_skewed), groups, order, outputs, scan_op
    ).unionByName(skewed_result)


def _prefix_scan_by_window(
    df: DataFrame,
    groups: Sequence[str],
    order: Order,
    outputs: Mapping[str, str],
    scan_op: _ScanAggregate,
) -> DataFrame:
    window = _build_preceding_window(groups, order)
    return df.withColumns(
        {
            name: scan_op.aggregate(column).over(window)
            for name, column in outputs.items()
        }
    )


def _prefix_scan_by_blocks(
    df: DataFrame,
    groups: Sequence[str],
    order: Order,
    outputs: Mapping[str, str],
    scan_op: _ScanAggregate,
    with_totals: bool = False,
) -> DataFrame:
    # Checkpoint so both downstream reads see the same block IDs, even if executors are lost in between.
    blocks = checkpoint(
        df.repartitionByRange(*groups, *order).withColumn(
            _BLOCK_COLUMN, spark_partition_id()
        )
    )
    # Struct equality treats null fields as equal, so null group keys don't need a null-safe join.
    blocks = blocks.withColumn("_group", struct(*groups))
    keys = [_BLOCK_COLUMN, "_group"]
    columns = list(outputs.values())

    carry_window = _build_preceding_window(["_group"], [_BLOCK_COLUMN])
    group_window = Window.partitionBy("_group")
    carry_exprs = {
        f"_carry_{column}": scan_op.aggregate(column).over(carry_window)
        for column in columns
    }
    total_exprs = {
        f"{column}_total": scan_op.aggregate(column).over(group_window)
        for column in columns
    }
    block_summaries = blocks.groupBy(*keys).agg(
        *(scan_op.aggregate(column).alias(column) for column in columns)
    )
    if with_totals:
        carry_df = block_summaries.withColumns({**carry_exprs, **total_exprs})
    else:
        # Only the first group in a block can have rows in preceding blocks.
        carry_df = block_summaries.withColumns(carry_exprs).dropna(
            how="all", subset=list(carry_exprs)
        )

    block_window = _build_preceding_window(keys, order)
    output_exprs = {
        name: scan_op.combine(
            col(f"_carry_{column}"), scan_op.aggregate(column).over(block_window)
        )
        for name, column in outputs.items()
    }
    return (
        blocks.join(carry_df.drop(*columns), keys, "left")
        .withColumns(output_exprs)
        .drop(*keys, *carry_exprs)
    )


def _build_preceding_window(groups: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*groups)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
