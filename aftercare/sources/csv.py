"""Readers for the raw CSV exports: comma-delimited, with a header row and quotes escaped by doubling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from aftercare.functions.parsing import as_id, as_number, as_time, as_whole
from aftercare.sources.files import Files

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Validate each file's header against the schema so that files with a different layout aren't mixed in.
READ_OPTIONS = {**CSV_OPTIONS, "inferSchema": "false", "enforceSchema": "false"}

# Column names and data types of the chartevents (bedside readings) export.
CHARTEVENTS_TYPES = {
    "subject_id": "bigint",
    "hadm_id": "bigint",
    "stay_id": "bigint",
    "caregiver_id": "bigint",
    "charttime": "timestamp",
    "storetime": "timestamp",
    "itemid": "bigint",
    "value": "string",
    "valuenum": "float",
    "valueuom": "string",
    "warning": "int",
}

_PARSERS_BY_TYPE = {
    "bigint": as_id,
    "int": as_whole,
    "float": lambda name: as_number(name, "float"),
    "timestamp": as_time,
    "string": col,
}


def build_string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def read_raw(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read an export with all columns as strings. Empty values become null; all others are unchanged.

    If ``columns`` is omitted, column names are taken from the header.
    """
    schema = None if columns is None else build_string_schema(columns)
    line_sep = _detect_line_separator(spark, path) if multiline else None
    return spark.read.options(**READ_OPTIONS).csv(
        path, schema=schema, multiLine=multiline, lineSep=line_sep
    )


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Detect an export's line separator. Spark's auto-detection would convert CRLF to LF inside fields."""
    header = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if header is not None and header.value.endswith("\r") else "\n"


def read_typed(
    spark: SparkSession, path: str, column_types: dict[str, str]
) -> DataFrame:
    """Read an export and cast it to ``column_types``. Unparseable fields become null; the rest of the row is kept.

    Fields are cast after the scan because the CSV reader's own conversion accepts ``NaN`` and
    ``12,5`` but rejects padded integers.
    """
    raw_df = read_raw(spark, path, columns=list(column_types))
    return raw_df.select(
        *(
            _PARSERS_BY_TYPE[dtype](name).alias(name)
            for name, dtype in column_types.items()
        )
    )


def read_head_lines(spark: SparkSession, path: str, n_records: int) -> list[str]:
    """Return the header and the first ``n_records`` lines of an export, reading its files in name order.

    Reads only as many files as needed, and only the first split of each.
    """
    lines: list[str] = []
    for file in Files(spark).data_files(path):
        header_offset = min(len(lines), 1)
        remaining = 1 + n_records - len(lines)
        if remaining == 0:
            break
        rows = (
            spark.read.text(file.path)
            .filter("value <> ''")
            .take(header_offset + remaining)
        )
        lines += [row.value for row in rows[header_offset:]]
    return lines
