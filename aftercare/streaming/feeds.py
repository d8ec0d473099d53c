"""Read landing directories as file streams and start checkpointed queries on them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from aftercare.session import configure
from aftercare.sources.csv import READ_OPTIONS
from aftercare.sources.lake import Lake


@dataclass(frozen=True)
class Feed:
    """A landing directory of ``parquet``, ``csv`` or ``json`` files, with its rate limit and trigger settings.

    Files must be fully written before they are moved into the directory.
    A batch reads at most ``max_bytes_per_batch``, which also bounds the rows a skewed key can send to one task.
    If ``poll_seconds`` is unset, the query stops after processing all available data, which suits scheduled runs.
    """

    path: str
    file_format: str = "parquet"
    max_bytes_per_batch: int = 2**30
    poll_seconds: int | None = None

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the directory as a stream. If ``schema`` is omitted, it is inferred from the existing files."""
        configure(spark)
        if schema is None:
            schema = spark.read.load(
                self.path, self.file_format, **self._options
            ).schema
        return spark.readStream.load(
            self.path,
            self.file_format,
            schema,
            maxBytesPerTrigger=self.max_bytes_per_batch,
            **self._options,
        )

    def start(
        self, lake: Lake, job_name: str, writer: DataStreamWriter
    ) -> StreamingQuery:
        """Start ``writer``, resuming from the lake's checkpoint for ``job_name`` if one exists."""
        writer = writer.option(
            "checkpointLocation", lake.path(f"live/_progress/{job_name}")
        )
        if self.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        return writer.start()

    @property
    def _options(self) -> dict[str, str]:
        return READ_OPTIONS if self.file_format == "csv" else {}
