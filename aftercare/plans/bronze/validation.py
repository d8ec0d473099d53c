"""Reconcile Bronze tables with the raw exports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from aftercare.plans.job import format_error
from aftercare.session import run_in_parallel, create_local_df
from aftercare.sources.catalog import Export
from aftercare.sources.csv import read_raw
from aftercare.sources.files import Files
from aftercare.sources.lake import Lake

log = logging.getLogger(__name__)

REPORT_LOCATION = "reports/bronze_validation.json"

ALL_PASSED = 0
NOTHING_SELECTED = 1
SOME_FAILED = 2

_CHECK_SCHEMA = (
    "table_name string, raw_exists boolean, bronze_exists boolean, success_exists boolean, raw_rows bigint, "
    "bronze_rows bigint, rows_match boolean, columns_match boolean, all_bronze_string boolean, "
    "status string, error string"
)


@dataclass
class TableCheck:
    """Validation result for one table.

    A table passes if its row count and columns match the export and all columns are strings.
    The success marker is reported but doesn't affect the status.
    """

    table_name: str
    raw_exists: bool = False
    bronze_exists: bool = False
    success_exists: bool = False
    raw_rows: int | None = None
    bronze_rows: int | None = None
    rows_match: bool = False
    columns_match: bool = False
    all_bronze_string: bool = False
    status: str = "FAIL"
    error: str | None = None


@dataclass(frozen=True)
class ValidationReport:
    checks: Sequence[TableCheck]

    @property
    def failed_tables(self) -> list[str]:
        return [check.table_name for check in self.checks if check.status != "PASS"]

    @property
    def exit_status(self) -> int:
        if not self.checks:
            return NOTHING_SELECTED
        return SOME_FAILED if self.failed_tables else ALL_PASSED

    def summary(self) -> dict[str, object]:
        total = len(self.checks)
        failed = self.failed_tables
        return {
            "total": total,
            "passed": total - len(failed),
            "failed": len(failed),
            "failed_tables": failed,
        }

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, map(astuple, self.checks), _CHECK_SCHEMA)


def validate_bronze(
    spark: SparkSession, lake: Lake, exports: Sequence[Export]
) -> ValidationReport:
    """Validate the tables in parallel and write the report. Errors are recorded in the affected table's result."""
    report = ValidationReport(
        run_in_parallel(
            spark, lambda export: _check_table(spark, lake, export), exports
        )
    )
    Files(spark).write_json(
        lake.path(REPORT_LOCATION), {**report.summary(), **asdict(report)}
    )
    log.info("Bronze validation: %s", report.summary())
    return report


def _check_table(spark: SparkSession, lake: Lake, export: Export) -> TableCheck:
    fs, check = Files(spark), TableCheck(export.name)
    raw_path = lake.raw_path(export.name)
    bronze_path = lake.bronze_path(export.name)
    try:
        check.raw_exists, check.bronze_exists = fs.exists(raw_path), fs.exists(
            bronze_path
        )
        check.success_exists = fs.is_complete(bronze_path)
        if not (check.raw_exists and check.bronze_exists):
            raise FileNotFoundError(
                f"Nothing found at {bronze_path if check.raw_exists else raw_path}"
            )
        raw = read_raw(spark, raw_path, export.multiline)
        bronze = spark.read.parquet(bronze_path)
        check.raw_rows, check.bronze_rows = raw.count(), bronze.count()
    except Exception as error:
        check.error = format_error(error)
        return check
    results = (
        check.raw_rows == check.bronze_rows,
        raw.columns == bronze.columns,
        {dtype for _, dtype in bronze.dtypes} == {"string"},
    )
    check.rows_match, check.columns_match, check.all_bronze_string = results
    check.status = "PASS" if all(results) else "FAIL"
    return check
