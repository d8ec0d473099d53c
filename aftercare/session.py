"""Helpers for Spark session setup, checkpointing, caching and running independent jobs in parallel."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# All times are UTC.
REQUIRED_CONF = {"spark.sql.session.timeZone": "UTC"}

# Defaults tuned for these jobs. Values already set on the session take precedence.
DEFAULT_CONF = {
    # Unless forced, AQE does not split skewed join partitions before an aggregation on the same key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # HotSpot does not JIT-compile methods above this size, which codegen for wide rows easily exceeds.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # There is one quantile sketch per item, and too many rows to fall back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "512",
    # Streaming state grows with the stays and requests, so keep it on disk and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Only for sessions built here: these must be set at startup, or would affect other code's output in a shared session.
STARTUP_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Together these let jobs and micro-batches reuse generated code instead of recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

MAX_PARALLEL_JOBS = 8
MAX_BROADCAST_ROWS = 100_000


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session tuned for these jobs. Master and resources come from ``spark-submit`` or ``conf``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_CONF, **(conf or {})})
        .getOrCreate()
    )
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply :data:`REQUIRED_CONF` and any :data:`DEFAULT_CONF` entries not already set on the session."""
    missing_defaults = {
        key: value
        for key, value in DEFAULT_CONF.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (missing_defaults | REQUIRED_CONF).items():
        spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="aftercare-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/aftercare-{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``df`` within a ``with`` block. This also gives join planning accurate size statistics."""
    try:
        df.persist().count()
        yield df
    finally:
        df.unpersist()


def broadcast_if_small(
    agg_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a narrow aggregate for joining back to its input, or return it unchanged if it exceeds ``max_rows``.

    Spark estimates an aggregate to be as large as its input, and would shuffle the input before seeing the actual size.
    """
    rows = agg_df.take(max_rows + 1)
    return (
        broadcast(create_local_df(agg_df.sparkSession, rows, agg_df.schema))
        if len(rows) <= max_rows
        else agg_df
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, such as coefficients. Using Arrow avoids starting a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``func`` on each item in a thread pool, so that the resulting Spark jobs run concurrently."""
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
