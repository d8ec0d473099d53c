"""Read and write Snappy-compressed Parquet tables, and upsert rows into partitioned tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from aftercare.functions.sql import quoted
from aftercare.session import run_in_parallel, new_scratch_path
from aftercare.sources.files import SUCCESS_MARKER, Files

_SCHEMA_FILE = "_schema.json"
_MERGE_JOURNAL_FILE = "_pending_merge.json"
_REJECTION_FILE = "_rejected.json"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    validator: Callable[[DataFrame], None] | None = None,
) -> int:
    """Overwrite the table at ``path`` and return the number of rows written.

    Partitioned tables also get a schema sidecar file, since directory names don't preserve partition column
    types and an empty table has no data files. If a ``validator`` is given, the success marker is written only
    after the stored rows pass validation. A table that fails validation can't be read.
    """
    observation = Observation()
    fs = Files(df.sparkSession)
    writer = df.observe(observation, count("*").alias("rows")).write.option(
        "partitionOverwriteMode", "STATIC"
    )
    writer = writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", validator is None
    )
    writer.parquet(
        path,
        mode="overwrite",
        partitionBy=list(partition_by) or None,
        compression="snappy",
    )
    if partition_by:
        fs.write_json(f"{path}/{_SCHEMA_FILE}", df.schema.jsonValue())
    if validator is not None:
        try:
            validator(read_table(df.sparkSession, path, df.schema))
        except ValueError as error:
            fs.write_json(f"{path}/{_REJECTION_FILE}", str(error))
            raise
        fs.write_text(f"{path}/{SUCCESS_MARKER}", "")
    return observation.get["rows"]


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory, restoring the original position and type of partition columns."""
    if schema is None:
        fs = Files(spark)
        if fs.read_json(f"{path}/{_MERGE_JOURNAL_FILE}") is not None:
            raise RuntimeError(
                f"A merge into {path} was stopped midway; run it again before reading the table"
            )
        if (reason := fs.read_json(f"{path}/{_REJECTION_FILE}")) is not None:
            raise RuntimeError(f"{path} failed its check: {reason}")
        schema_json = fs.read_json(f"{path}/{_SCHEMA_FILE}")
        if schema_json is None:
            return spark.read.parquet(path)
        schema = StructType.fromJson(schema_json)
    return (
        spark.read.schema(schema).parquet(path).selectExpr(*map(quoted, schema.names))
    )


def materialise(df: DataFrame) -> DataFrame:
    """Materialise a wide DataFrame as Parquet in the shared scratch directory to allow column pruning.

    The table survives executor loss and is deleted on application exit.
    """
    spark = df.sparkSession
    path = f"{Files(spark).new_temporary_folder()}/table"
    df.write.parquet(path, mode="errorifexists", compression="snappy")
    return spark.read.schema(df.schema).parquet(path)


def upsert_rows(
    rows: DataFrame,
    path: str,
    key: str,
    partition_by: Sequence[str],
    deletes_df: DataFrame | None = None,
) -> None:
    """Upsert ``rows`` by ``key`` and delete the keys in ``deletes_df``, rewriting only the affected partitions.

    The new partitions are staged in the shared scratch directory and recorded in a journal before the table is
    modified, so :func:`finish_pending_merge` can complete a merge that was interrupted at any point.
    """
    spark = rows.sparkSession
    finish_pending_merge(spark, path)
    target_df = read_table(spark, path)
    keys_df = (
        rows.select(key)
        if deletes_df is None
        else rows.select(key).union(deletes_df.select(key))
    )
    partitions_df = (
        rows.unionByName(target_df.join(keys_df, key, "left_semi"))
        .select(*partition_by)
        .distinct()
    )
    partitions = [
        dict(zip(partition_by, row, strict=True)) for row in partitions_df.collect()
    ]
    if not partitions:
        return
    unchanged_df = target_df.filter(
        reduce(or_, map(_build_partition_filter, partitions))
    ).join(keys_df, key, "left_anti")
    staging_path = new_scratch_path(spark, "merge")
    write_table(rows.unionByName(unchanged_df), staging_path, partition_by)
    journal = {"staging": staging_path, "partitions": partitions}
    Files(spark).write_json(f"{path}/{_MERGE_JOURNAL_FILE}", journal)
    finish_pending_merge(spark, path)


def finish_pending_merge(spark: SparkSession, path: str) -> None:
    """Publish any partitions staged by a pending merge into ``path``."""
    fs = Files(spark)
    journal = fs.read_json(f"{path}/{_MERGE_JOURNAL_FILE}")
    if journal is None:
        return
    staged_df = read_table(spark, journal["staging"])

    def publish_partition(partition: Mapping[str, object]) -> None:
        partition_path = "/".join(
            [path, *(f"{column}={value}" for column, value in partition.items())]
        )
        write_table(
            staged_df.filter(_build_partition_filter(partition)).drop(*partition),
            partition_path,
        )

    run_in_parallel(spark, publish_partition, journal["partitions"])
    fs.write_json(f"{path}/{_MERGE_JOURNAL_FILE}", None)


def _build_partition_filter(partition: Mapping[str, object]) -> Column:
    return reduce(
        and_, (col(column) == value for column, value in partition.items()), lit(True)
    )
