"""Change detection for incremental refreshes of the Gold table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, struct

from aftercare.functions.parsing import as_time
from aftercare.operators.frames import union_all
from aftercare.operators.lookup import Lookup
from aftercare.tasks import TASKS

# The column in each table that records when a row, or a patient's death, became available.
AVAILABILITY_TIME_COLUMNS = {
    "admissions": "dischtime",
    "chartevents": "storetime",
    "labevents": "storetime",
    "patients": "dod",
}


@dataclass(frozen=True)
class ChangedKeys:
    """Keys with new data: the ``hadm_id`` of new rows (``stays``) and ``subject_id`` of new deaths (``subjects``)."""

    stays: DataFrame
    subjects: DataFrame


def is_available_before(table: str, cutoff: datetime) -> Column:
    """Return whether a row was available before ``cutoff`` (UTC). False if its timestamp is null or unparseable."""
    return coalesce(
        as_time(AVAILABILITY_TIME_COLUMNS[table])
        < lit(cutoff.isoformat()).cast("timestamp"),
        lit(False),
    )


def get_changed_keys_since(
    read_table: Callable[[str], DataFrame], cutoff: datetime
) -> ChangedKeys:
    """Return the keys of discharges, readings, lab results and deaths that were not available before ``cutoff``."""
    new_rows = {
        table: read_table(table).filter(~is_available_before(table, cutoff))
        for table in AVAILABILITY_TIME_COLUMNS
    }
    deaths = new_rows.pop("patients").filter("dod IS NOT NULL")
    return ChangedKeys(
        union_all(df.select("hadm_id") for df in new_rows.values()),
        deaths.select("subject_id"),
    )


def get_affected_admissions(
    admissions: DataFrame, changed_keys: ChangedKeys
) -> DataFrame:
    """Return all admissions of subjects with new data, since a stay's labels depend on later stays.

    ``has_new_rows`` flags the admissions whose features must be recomputed.
    """
    changed_stays = changed_keys.stays.distinct().withColumn("has_new_rows", lit(True))
    flagged = admissions.join(changed_stays, "hadm_id", "left").fillna(
        False, ["has_new_rows"]
    )
    subjects = (
        flagged.filter("has_new_rows")
        .select("subject_id")
        .union(changed_keys.subjects)
        .distinct()
    )
    lookup = Lookup(
        subjects,
        "subject_id",
        sized_by=admissions.select("subject_id").union(changed_keys.subjects),
    )
    return lookup.join(flagged, "hadm_id", "left_semi", keys_from=admissions)


def get_changed_rows(updated_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the Gold rows of ``updated_df`` that are new or differ from ``existing_df``, with a ``change`` type."""
    before = existing_df.select("hadm_id", struct(*updated_df.columns).alias("before"))
    joined = updated_df.withColumn("after", struct(*updated_df.columns)).join(
        before, "hadm_id", "left"
    )
    labels_changed = " OR ".join(
        f"before.{task.event_column} <> {task.event_column}" for task in TASKS
    )
    return joined.filter("NOT before <=> after").selectExpr(
        *updated_df.columns,
        f"CASE WHEN before IS NULL THEN 'inserted' WHEN {labels_changed} THEN 'relabelled' "
        "ELSE 'same_events' END AS change",
    )
