"""Generic DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, struct

from aftercare.functions.sql import quoted


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown on them.

    Use this for expensive expressions referenced by later filters or joins. Catalyst inlines a projected
    expression into every predicate it pushes down, which would parse the same string up to five times.
    It doesn't push predicates through a generator.
    """
    packed = struct(*(column.alias(name) for name, column in columns.items()))
    exploded = df.withColumn("_once", explode(array(packed)))
    return exploded.withColumns({name: col(f"_once.{name}") for name in columns}).drop(
        "_once"
    )


def repartition_small_scan(
    df: DataFrame, key: str, source_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan of a few small files by its unique ``key``, before work that far outweighs the shuffle.

    Such files may contain a single row group, which only one task can read. Larger tables are returned unchanged.
    If ``df`` is derived, pass the stored table it is read from as ``source_df``.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    source_df = df if source_df is None else source_df
    is_small_scan = (
        source_df.rdd.getNumPartitions() <= parallelism
        and len(source_df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism, key) if is_small_scan else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the table"
) -> None:
    """Fail fast with a ``ValueError`` listing any required ``columns`` missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(
            f"Required columns are missing from {table_name}: {', '.join(missing)}"
        )


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that have no non-null values."""
    non_null_counts = df.selectExpr(
        *(f"count({quoted(name)})" for name in df.columns)
    ).first()
    return df.drop(
        *(
            name
            for name, count in zip(df.columns, non_null_counts, strict=True)
            if not count
        )
    )


def find_missing_columns(**dfs: DataFrame) -> dict[str, list[str]]:
    """Return, for each named DataFrame, the columns missing from it but present in any of the others."""
    all_columns = {name for df in dfs.values() for name in df.columns}
    return {label: sorted(all_columns - set(df.columns)) for label, df in dfs.items()}
