"""Ingest the raw CSV exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from aftercare.functions.parsing import as_id
from aftercare.operators.frames import union_all
from aftercare.operators.quality import profile_columns
from aftercare.operators.requests import REQUEST_SCHEMA
from aftercare.plans.job import Job, format_error
from aftercare.session import run_in_parallel
from aftercare.sources import catalog
from aftercare.sources.catalog import Export, Table
from aftercare.sources.csv import (
    CHARTEVENTS_TYPES,
    read_head_lines,
    read_raw,
    read_typed,
)
from aftercare.sources.files import Files
from aftercare.sources.lake import Lake

PREVIEW_ROWS = 5

_RAW_BYTES_PER_WRITER = 256 << 20

# Records per development sample. chartevents needs more, as few of its rows are vital signs for a given stay.
SAMPLE_RECORDS = 99
SAMPLE_RECORDS_BY_TABLE = {"chartevents": 10_000}


def get_stage_name(export: Export) -> str:
    return f"bronze_{export.name}"


def ingest_table(spark: SparkSession, lake: Lake, export: Export) -> DataFrame:
    """Copy an export to its Bronze table, keeping every column as a string, with no filtering or casting."""
    with Job(get_stage_name(export), spark, lake) as job:
        path = lake.raw_path(export.name)
        raw = job.read(path, lambda: read_raw(spark, path, export.multiline))
        return job.write(
            Table(export.bronze_location),
            _repartition_for_write(raw, path) if export.multiline else raw,
        )


def _repartition_for_write(raw: DataFrame, path: str) -> DataFrame:
    """Repartition to encode and write in parallel, since each multiline CSV file is parsed by a single task."""
    spark = raw.sparkSession
    files = Files(spark).data_files(path)
    num_writers = max(
        spark.sparkContext.defaultParallelism,
        sum(file.size for file in files) // _RAW_BYTES_PER_WRITER,
    )
    return raw.repartition(num_writers) if len(files) < num_writers else raw


def ingest(
    spark: SparkSession, lake: Lake, exports: Sequence[Export]
) -> dict[str, str]:
    """Ingest ``exports`` in parallel and return any errors by export name. One failure doesn't stop the others."""
    errors = {}

    def try_ingest(export: Export) -> None:
        try:
            ingest_table(spark, lake, export)
        except Exception as error:
            errors[export.name] = format_error(error)

    run_in_parallel(spark, try_ingest, exports)
    return errors


def ingest_score_requests(spark: SparkSession, lake: Lake) -> DataFrame:
    """Ingest the scoring requests from JSON Lines.

    Each line has a ``request_id``, ``requested_at``, ``task`` and ``body``. The body is stored as a string and only
    validated at scoring time. A malformed line can't be traced to a request, so it fails the load.
    """
    with Job("bronze_score_requests", spark, lake) as job:
        path = lake.path(catalog.RAW_REQUESTS_LOCATION)
        raw_requests = job.read(
            path, lambda: spark.read.json(path, REQUEST_SCHEMA, mode="FAILFAST")
        )
        return job.write(catalog.BRONZE_REQUESTS, raw_requests)


def bronze_profile(
    spark: SparkSession, lake: Lake, exports: Sequence[Export]
) -> DataFrame:
    """Return row, null and character counts per Bronze table and column, for reconciliation with the source."""

    def profile_table(export: Export) -> DataFrame:
        return profile_columns(
            spark.read.parquet(lake.bronze_path(export.name)), export.name
        )

    return union_all(run_in_parallel(spark, profile_table, exports))


def ingest_typed_chartevents(spark: SparkSession, lake: Lake) -> DataFrame:
    """Ingest ``chartevents`` with its declared column types, for exploration without Silver.

    The table is stored separately from Bronze, where all columns must remain strings.
    """
    with Job("chartevents_typed_ingest", spark, lake) as job:
        path = lake.raw_path("chartevents")
        table = job.write(
            catalog.TYPED_CHARTEVENTS,
            job.read(path, lambda: read_typed(spark, path, CHARTEVENTS_TYPES)),
        )
        job.report(
            schema=table.schema.simpleString(),
            preview=[row.asDict() for row in table.take(PREVIEW_ROWS)],
        )
        return table


def write_raw_samples(
    spark: SparkSession, lake: Lake, exports: Sequence[Export], target: Lake
) -> DataFrame:
    """Copy the first records of each non-multiline export into the raw layer of a development lake.

    Returns one row per sample with its row count, column count, and the min and max of its first column.
    """
    fs = Files(spark)

    def write_sample(export: Export) -> DataFrame:
        path = target.raw_path(export.name)
        if path == lake.raw_path(export.name):
            raise ValueError("A sample must not replace the export that it is cut from")
        sample_size = SAMPLE_RECORDS_BY_TABLE.get(export.name, SAMPLE_RECORDS)
        fs.write_text(
            path,
            "".join(
                f"{line}\n"
                for line in read_head_lines(
                    spark, lake.raw_path(export.name), sample_size
                )
            ),
        )
        sample = read_raw(spark, path)
        key = as_id(sample.columns[0])
        return sample.agg(
            lit(export.name).alias("table_name"),
            count("*").alias("sample_rows"),
            lit(len(sample.columns)).alias("column_count"),
            F.min(key).alias("first_key"),
            F.max(key).alias("last_key"),
        )

    return union_all(
        run_in_parallel(
            spark, write_sample, [export for export in exports if not export.multiline]
        )
    )
