"""Caching and aggregation of training rows as NumPy blocks.

Fitting makes many passes over the same rows. Each Arrow batch is serialised once into a single value, so later
passes only copy bytes, and every pass returns an aggregate whose size doesn't depend on the row count.
The blocks are kept in an RDD because, over thousands of passes, query planning would cost more than the aggregation.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

from aftercare.session import get_shared_dir

Arrays = Sequence[np.ndarray]
Step = Callable[[Arrays], Arrays]
Merge = Callable[[Arrays, Arrays], Arrays]
Regroup = Callable[[Iterable[Arrays]], Iterable[Arrays]]

# Maximum number of partial aggregates merged at each node of the tree reduction.
MERGE_FAN_IN = 64

# Checkpointing writes every block, so lineage is only truncated once per this many updates.
UPDATES_PER_CHECKPOINT = 8

_SERIALIZED_SCHEMA = StructType().add("arrays", BinaryType())


def as_matrix(vectors: pa.Array, width: int = -1) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix, one row per array. Empty input requires ``width``."""
    return vectors.flatten().to_numpy().reshape(len(vectors), width)


def add(left: Arrays, right: Arrays) -> Arrays:
    return [a + b for a, b in zip(left, right, strict=True)]


class CachedBlocks:
    """Context manager that converts each batch of ``rows`` with ``to_block`` and caches the resulting blocks.

    If ``tasks`` is set, the blocks are repartitioned into that many partitions. ``regroup`` is applied per partition.
    The cache keeps its lineage, so blocks are recomputed if an executor is lost.
    """

    def __init__(
        self,
        rows: DataFrame,
        to_block: Callable[[pa.RecordBatch], Arrays],
        tasks: int | None = None,
        regroup: Regroup = iter,
    ) -> None:
        blocks_df = rows.mapInArrow(
            lambda batches: _serialize_blocks(
                to_block(batch) for batch in batches if batch.num_rows
            ),
            _SERIALIZED_SCHEMA,
        )
        partitioned_df = blocks_df if tasks is None else blocks_df.repartition(tasks)
        self._blocks = partitioned_df.rdd.mapPartitions(
            lambda partition: regroup(pickle.loads(row.arrays) for row in partition)
        )
        self._spark, self._updates = rows.sparkSession, 0

    def __enter__(self) -> CachedBlocks:
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    def total(self, summarise: Step, merge: Merge = add) -> Arrays | None:
        """Summarise every block and tree-reduce the results in one pass. Returns None if there are no rows."""
        summaries = self._blocks.mapPartitions(partial(_merged, summarise, merge))
        n_partitions = self._blocks.getNumPartitions()
        while n_partitions > MERGE_FAN_IN:
            n_partitions = math.ceil(n_partitions / MERGE_FAN_IN)
            summaries = summaries.repartition(n_partitions).mapPartitions(
                partial(_merged, list, merge)
            )
        partial_results = summaries.collect()
        return reduce(merge, partial_results) if partial_results else None

    def update(self, transform: Step) -> None:
        """Apply ``transform`` to every block and replace the cache with the result."""
        updated_blocks = self._blocks.map(transform).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self._updates += 1
        if self._updates % UPDATES_PER_CHECKPOINT == 0:
            get_shared_dir(self._spark)
            updated_blocks.checkpoint()
        updated_blocks.count()
        self._blocks.unpersist()
        self._blocks = updated_blocks


def _merged(summarise: Step, merge: Merge, blocks: Iterable[Arrays]) -> list[Arrays]:
    _exclude_modules_from_gc()
    # A trial step may overflow. The caller detects this in the result and reduces the step size.
    with np.errstate(all="ignore"):
        summaries = map(summarise, blocks)
        first = next(summaries, None)
        return [] if first is None else [list(reduce(merge, summaries, first))]


@cache
def _exclude_modules_from_gc() -> None:
    """Freeze existing objects: workers run GC after every task, and scanning imported modules takes as long as a pass."""
    gc.freeze()


def _serialize_blocks(blocks: Iterable[Arrays]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"arrays": [pickle.dumps(list(block))]}) for block in blocks
    )
