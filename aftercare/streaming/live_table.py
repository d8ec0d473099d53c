"""Parquet tables that support streaming upserts using a bounded number of directories."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array_position, col, lit, row_number

from aftercare.sources.files import Files
from aftercare.sources.parquet import write_table

_CHANGES, _SNAPSHOTS = "changes", "snapshots"

RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table whose rows are upserted by ``keys``. Without keys, it is append-only.

    Each batch writes only its own rows to a directory, then adds a commit marker with its batch ID. This keeps
    write cost proportional to batch size, makes replays idempotent, and hides partial writes. Readers take each
    key's row from the latest batch. A full snapshot is written every ``snapshot_every`` batches, which bounds the
    number of batches merged on read. Directories (slots) are reused once two snapshots have superseded them.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    snapshot_every: int = 64

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch, which must have at most one row per key. Can be passed to ``foreachBatch``."""
        self._store(rows, _CHANGES, batch_id, n_slots=2 * self.snapshot_every + 2)
        snapshots = self._slots(_SNAPSHOTS)
        if (
            batch_id in snapshots
            or batch_id - max(snapshots, default=-1) >= self.snapshot_every
        ):
            self.replace(self._merged(batch_id, batch_id + 1, lambda df: df), batch_id)

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as a full snapshot of the table as of ``batch_id``."""
        self._store(rows, _SNAPSHOTS, batch_id, n_slots=3)

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return max([-1, *self._slots(_CHANGES), *self._slots(_SNAPSHOTS)])

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        df = self.read_before(float("inf"))
        if df is None:
            raise FileNotFoundError(f"No batch has been written to {self.path}")
        return df

    def read_before(
        self, batch_id: float, key_filter: RowFilter = lambda rows: rows
    ) -> DataFrame | None:
        """Read the table as it was before ``batch_id``, even if that batch has already been attempted.

        Returns None if there is no earlier batch. ``key_filter`` is applied before the merge, so rows with
        other keys are never shuffled.
        """
        return self._merged(batch_id, batch_id, key_filter)

    def _merged(
        self, snapshot_before: float, changes_before: float, key_filter: RowFilter
    ) -> DataFrame | None:
        snapshots = self._slots(_SNAPSHOTS)
        reader = self.spark.read
        snapshot_id = max(
            (batch for batch in snapshots if batch < snapshot_before), default=-1
        )
        base_df = (
            key_filter(reader.parquet(self._folder(_SNAPSHOTS, snapshots[snapshot_id])))
            if snapshot_id >= 0
            else None
        )
        slots = [
            slot
            for batch, slot in sorted(self._slots(_CHANGES).items())
            if snapshot_id < batch < changes_before
        ]
        if not slots:
            return base_df
        change_paths = (self._folder(_CHANGES, slot) for slot in slots)
        changes_df = key_filter(
            reader.option("basePath", f"{self.path}/{_CHANGES}").parquet(*change_paths)
        )
        if not self.keys:
            return (
                changes_df.drop("slot")
                if base_df is None
                else changes_df.drop("slot").unionByName(base_df)
            )
        dedup_window = Window.partitionBy(*self.keys).orderBy(
            array_position(lit(slots), col("slot")).desc()
        )
        latest_df = (
            changes_df.withColumn("slot", row_number().over(dedup_window))
            .filter("slot = 1")
            .drop("slot")
        )
        return (
            latest_df
            if base_df is None
            else latest_df.unionByName(
                base_df.join(changes_df, list(self.keys), "left_anti")
            )
        )

    def _store(self, rows: DataFrame, subdir: str, batch_id: int, n_slots: int) -> None:
        slot_by_batch = self._slots(subdir)
        batch_by_slot = {slot: batch for batch, slot in slot_by_batch.items()}
        slot_path = self._folder(
            subdir,
            slot_by_batch.get(
                batch_id,
                min(range(n_slots), key=lambda slot: batch_by_slot.get(slot, -1)),
            ),
        )
        write_table(rows, slot_path)
        Files(self.spark).write_text(f"{slot_path}/_batch_{batch_id}", "")

    def _folder(self, subdir: str, slot: int | str) -> str:
        return f"{self.path}/{subdir}/slot={slot}"

    def _slots(self, subdir: str) -> dict[int, int]:
        """Map each committed batch ID to its slot."""
        markers = (
            marker.split("/")[-2:]
            for marker in Files(self.spark).glob(
                f"{self._folder(subdir, '*')}/_batch_*"
            )
        )
        return {
            int(batch.removeprefix("_batch_")): int(slot.removeprefix("slot="))
            for slot, batch in markers
        }
