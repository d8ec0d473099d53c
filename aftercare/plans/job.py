"""Shared job infrastructure: timing, metrics, logging and run records."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from types import TracebackType
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from aftercare.plans.tables import TableResolver
from aftercare.sources.catalog import Table
from aftercare.sources.files import Files
from aftercare.sources.lake import Lake, Source, open_lake
from aftercare.sources.parquet import read_table, write_table

log = logging.getLogger("aftercare")

SUCCESS, FAILED = "SUCCESS", "FAILED"

RECORD_SCHEMA = "stage string, status string, row_count bigint, input_paths string, output_path string, run_seconds double"


@dataclass
class RunRecord:
    """Metadata for one job run. ``output_path`` and ``row_count`` refer to the last table written."""

    stage: str
    status: str = FAILED
    row_count: int | None = None
    input_paths: str = ""
    output_path: str = ""
    run_seconds: float = 0.0
    error: str | None = None
    metrics: dict[str, Any] = field(default_factory=dict)

    @staticmethod
    def path(lake: Lake, stage: str) -> str:
        return lake.path(f"runs/{lake.run_id}/{stage}.json")

    @classmethod
    def load(cls, fs: Files, lake: Lake, stage: str) -> RunRecord | None:
        payload = fs.read_json(cls.path(lake, stage))
        return None if payload is None else cls(**payload)

    def save(self, fs: Files, lake: Lake) -> None:
        fs.write_json(self.path(lake, self.stage), asdict(self))


def get_failed_stages(fs: Files, lake: Lake) -> list[str]:
    """Return the names of the stages that failed in the lake's current run."""
    records = filter(None, map(fs.read_json, fs.glob(RunRecord.path(lake, "*"))))
    return [record["stage"] for record in records if record["status"] == FAILED]


def run_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return one record per run and stage in the lake, with metrics as a JSON string."""
    path_glob = RunRecord.path(replace(open_lake(spark, source), run_id="*"), "*")
    records_df = spark.read.json(
        path_glob, f"{RECORD_SCHEMA}, error string, metrics string"
    )
    return records_df.selectExpr(
        "element_at(split(_metadata.file_path, '/'), -2) AS run_id", "*"
    )


def format_error(error: BaseException) -> str:
    """Return the first line of the error message, without Spark's stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__


class Job(TableResolver):
    """Context manager for writing tables. Logs and saves the :class:`RunRecord` on exit."""

    def __init__(self, name: str, spark: SparkSession, source: Source) -> None:
        super().__init__(spark, source)
        self.record = RunRecord(name)
        self._observations: list[Observation] = []
        self._started = time.monotonic()

    def __enter__(self) -> Job:
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        record = self.record
        record.status, record.error = (
            (SUCCESS, None) if error is None else (FAILED, format_error(error))
        )
        record.input_paths = ",".join(self.input_paths)
        record.run_seconds = time.monotonic() - self._started
        log.log(
            logging.INFO if error is None else logging.ERROR,
            "%s",
            json.dumps(asdict(record), default=str),
        )
        record.save(self.files, self.lake)

    def report(self, **metrics: Any) -> None:
        self.record.metrics.update(metrics)

    def measured(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Attach named ``aggregates`` to ``df`` as metrics, collected on the next write without an extra pass."""
        self._observations.append(Observation())
        return df.observe(self._observations[-1], *aggregates)

    def counted(self, metric_name: str, df: DataFrame) -> DataFrame:
        return self.measured(df, count("*").alias(metric_name))

    def write(
        self,
        table: Table,
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite ``table`` and read it back. The output is not published if ``validate`` raises."""
        path = self.lake.path(table.location)
        out_df = df.hint("rebalance", *table.partition_by) if table.rebalanced else df
        self.record.output_path, self.record.row_count = path, write_table(
            out_df, path, table.partition_by, validate
        )
        self.note_origin(table)
        self._collect_metrics()
        return read_table(self.spark, path, df.schema)

    def write_lines(self, location: str, lines_df: DataFrame) -> None:
        """Write the single-column ``lines_df`` as text files, overwriting the directory at ``location``."""
        path = self.lake.path(location)
        self.counted("lines", lines_df).write.mode("overwrite").text(path)
        self._collect_metrics()
        self.record.output_path, self.record.row_count = path, self.record.metrics.pop(
            "lines"
        )

    def save_model(self, name: str, model: object) -> None:
        super().save_model(name, model)
        self.record.output_path = self.lake.model_path(name)

    def _collect_metrics(self) -> None:
        while self._observations:
            try:
                self.report(**self._observations.pop(0).get)
            except Py4JJavaError:
                log.info(
                    "%s: a count is unknown because Spark skipped a join with an empty table",
                    self.record.stage,
                )
