"""Paths and source table access for a data lake whose layers share one base path."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession

from aftercare.functions.parsing import as_id
from aftercare.session import new_scratch_path
from aftercare.settings import Settings
from aftercare.sources.catalog import BRONZE_REQUESTS, EXPORTS, SCORE_REQUESTS
from aftercare.sources.files import DataFile, Files

# Columns that hold 64-bit IDs in any source table.
ID_COLUMNS = frozenset(
    "subject_id hadm_id stay_id caregiver_id itemid labevent_id "
    "patientunitstayid hospitalid vitalperiodicid diagnosisid medicationid".split()
)


def _new_run_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"


@dataclass(frozen=True)
class Lake:
    """The storage locations and settings used by jobs.

    ``base_path`` is a local directory or any Hadoop URI. If ``extract_path`` is set, source tables are read
    from ``<extract_path>/<table>.parquet`` instead of Bronze. Run records are stored under ``run_id``.
    """

    base_path: str
    settings: Settings = field(default_factory=Settings)
    extract_path: str | None = None
    run_id: str = field(default_factory=_new_run_id)

    def path(self, location: str) -> str:
        return f"{self.base_path.rstrip('/')}/{location}"

    def raw_path(self, table: str) -> str:
        return self.path(EXPORTS[table].raw_location)

    def bronze_path(self, table: str) -> str:
        return self.path(
            BRONZE_REQUESTS.location
            if table == SCORE_REQUESTS
            else EXPORTS[table].bronze_location
        )

    def model_path(self, name: str) -> str:
        return self.path(f"models/{name}.json")

    def source_path(self, table: str) -> str:
        if self.extract_path is None:
            return self.bronze_path(table)
        return f"{self.extract_path.rstrip('/')}/{table}.parquet"

    def streamed_path(self, table: str) -> str:
        """Return a source table's streaming sink path. A file sink can't share a directory with the batch load."""
        return self.path(f"bronze/live/{table}")

    def read_source(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a source table's batch and streamed rows, casting IDs to integers and leaving other columns as is."""
        batch_df = with_integer_ids(spark.read.parquet(self.source_path(table)))
        streamed_df = self._streamed(spark, table)
        return (
            batch_df
            if streamed_df is None
            else batch_df.unionByName(
                with_integer_ids(streamed_df), allowMissingColumns=True
            )
        )

    def source_files(self, spark: SparkSession, table: str) -> list[DataFile]:
        """List the input files of :meth:`read_source`. The list is empty if the table doesn't exist."""
        fs = Files(spark)
        path = self.source_path(table)
        streamed_df = self._streamed(spark, table)
        files = fs.data_files(path) if fs.exists(path) else []
        if streamed_df is not None:
            committed = set(map(basename, streamed_df.inputFiles()))
            files += [
                file
                for file in fs.data_files(self.streamed_path(table))
                if basename(file.path) in committed
            ]
        return files

    def _streamed(self, spark: SparkSession, table: str) -> DataFrame | None:
        path = self.streamed_path(table)
        return (
            spark.read.parquet(path)
            if Files(spark).glob(f"{path}/_spark_metadata/[0-9]*")
            else None
        )


Source = Lake | str


def open_lake(spark: SparkSession, source: Source) -> Lake:
    """Return ``source`` if it is a lake. For an extract path, create a lake in the shared scratch directory."""
    if isinstance(source, Lake):
        return source
    return Lake(new_scratch_path(spark, "lake"), extract_path=str(source))


def with_integer_ids(df: DataFrame) -> DataFrame:
    """Cast the ID columns that Bronze stores as strings to integers. Unparseable IDs become null."""
    string_id_columns = [
        name
        for name, dtype in df.dtypes
        if name.lower() in ID_COLUMNS and dtype == "string"
    ]
    return (
        df.withColumns({name: as_id(name) for name in string_id_columns})
        if string_id_columns
        else df
    )
