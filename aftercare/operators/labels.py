"""Time-to-event outcome labels for readmission and mortality.

Each label consists of an event flag and a time. A stay with no event within the horizon is censored
at the horizon. Event times are at least one day, because the survival models require positive times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    when,
)

from aftercare.functions.clinical import days_between
from aftercare.functions.parsing import as_time
from aftercare.operators.frames import require_columns, union_all
from aftercare.operators.ordered import with_preceding_min
from aftercare.tasks import MORTALITY, READMISSION, Task

# Post-discharge labels use the mean calendar month; in-hospital labels use a twelfth of 365 days.
DAYS_PER_MONTH = 30.4375
INHOSPITAL_HORIZON_DAYS = 365
INHOSPITAL_DAYS_PER_MONTH = INHOSPITAL_HORIZON_DAYS / 12

TIMELINE_COLUMNS = ["subject_id", "hadm_id", "admittime", "index_time"]
READMISSION_COLUMNS = (
    "subject_id hadm_id index_time next_admittime days_to_next_admission "
    "readmission_event_30d readmission_time_days"
).split()
MORTALITY_COLUMNS = (
    "subject_id hadm_id index_time dod days_to_death_after_discharge "
    "mortality_event_12m mortality_time_days mortality_time_months"
).split()
INHOSPITAL_COLUMNS = (
    "hadm_id split duration_days event_flag_mortality time_days time_months "
    "event_observed event_flag_readmission readmit_30d"
).split()


def with_readmission(stays: DataFrame, sized_by: DataFrame | None = None) -> DataFrame:
    """Label readmission using the subject's next stay in admission order, even if the two overlap.

    Pass the raw admissions as ``sized_by`` to avoid computing ``stays`` twice; see :func:`with_preceding_min`.
    """
    latest_first = [desc("admittime"), desc("hadm_id")]
    with_next = with_preceding_min(
        stays, ["subject_id"], latest_first, "admittime", "next_admittime", sized_by
    )
    return _label_readmission(with_next)


def with_readmission_after_discharge(
    stays: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Label readmission using the earliest of the raw ``admissions`` that starts strictly after discharge.

    Discharges and admissions are unioned into one timeline per subject and scanned in reverse order, which
    avoids a many-to-many join on the subject.
    """
    admit_times = admissions.select("subject_id", as_time("admittime").alias("_start"))
    timeline = union_all([stays, admit_times]).withColumn(
        "_moment", coalesce("index_time", "_start")
    )
    # Discharges sort first on ties, so an admission at the exact discharge time is excluded.
    latest_first = [desc("_moment"), asc_nulls_first("_start")]
    with_next = with_preceding_min(
        timeline,
        ["subject_id"],
        latest_first,
        "_start",
        "next_admittime",
        sized_by=admissions,
    )
    return _label_readmission(
        with_next.filter(col("index_time").isNotNull()).drop("_moment", "_start")
    )


READMISSION_RULES = {
    "next_stay": with_readmission,
    "after_discharge": with_readmission_after_discharge,
}


def get_stays_to_relabel(incoming: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Upsert ``incoming`` stays into their subjects' ``existing`` labelled stays, keeping prior labels in ``old``.

    An incoming stay replaces any existing row with the same ``hadm_id`` and has a null ``old``.
    """
    if existing is None:
        return incoming.withColumn("old", lit(None))
    history = existing.join(incoming, "hadm_id", "left_anti").selectExpr(
        *TIMELINE_COLUMNS, "struct(next_admittime) AS old"
    )
    return union_all([incoming, history])


def get_changed_readmission_labels(stays: DataFrame) -> DataFrame:
    """Relabel the output of :func:`get_stays_to_relabel` and return only new or changed labels."""
    changed = with_readmission(stays).filter("NOT old <=> struct(next_admittime)")
    return changed.select(*READMISSION_COLUMNS, "admittime")


def _label_readmission(stays: DataFrame) -> DataFrame:
    gap_column = "days_to_next_admission"
    with_gap = stays.withColumn(
        gap_column, days_between("index_time", "next_admittime")
    )
    return with_gap.withColumns(
        _build_censored_label_columns(READMISSION, col(gap_column))
    )


def with_mortality(stays: DataFrame) -> DataFrame:
    """Label one-year mortality. ``dod`` has no time of day, so death on the discharge date is not an event."""
    gap_column = "days_to_death_after_discharge"
    return (
        stays.withColumn(
            gap_column, days_between("index_time", col("dod").cast("timestamp"))
        )
        .withColumns(_build_censored_label_columns(MORTALITY, col(gap_column)))
        .withColumn(
            "mortality_time_months", col(MORTALITY.time_column) / DAYS_PER_MONTH
        )
    )


def _build_censored_label_columns(
    task: Task, days_to_event: Column
) -> dict[str, Column]:
    is_observed = (days_to_event > 0) & (days_to_event <= task.horizon_days)
    return {
        task.event_column: when(is_observed, 1).otherwise(0),
        task.time_column: when(
            is_observed, greatest(days_to_event, lit(1.0))
        ).otherwise(float(task.horizon_days)),
    }


def with_inhospital_survival(stays: DataFrame) -> DataFrame:
    """Label in-hospital mortality, measured from admission and censored at discharge or after one year."""
    require_columns(stays, ["duration_days", "event_flag_mortality"], "the stays")
    duration_days = col("duration_days")
    mortality_flag = col("event_flag_mortality")
    time_days = least(duration_days, lit(INHOSPITAL_HORIZON_DAYS))
    died_within_horizon = (mortality_flag == 1) & (
        duration_days <= INHOSPITAL_HORIZON_DAYS
    )
    return stays.withColumns(
        {
            "time_days": time_days,
            "time_months": time_days / INHOSPITAL_DAYS_PER_MONTH,
            "event_observed": when(
                mortality_flag.isNotNull(), died_within_horizon.cast("int")
            ),
        }
    )


def with_short_stay_readmission(stays: DataFrame) -> DataFrame:
    """Add ``readmit_30d``, which flags a readmission following a stay of at most 30 days."""
    require_columns(stays, ["duration_days", READMISSION.event_column], "the stays")
    event = col(READMISSION.event_column)
    is_short_stay_readmission = (event == 1) & (
        col("duration_days") <= READMISSION.horizon_days
    )
    return stays.withColumns(
        {
            "event_flag_readmission": event,
            "readmit_30d": is_short_stay_readmission.cast("int"),
        }
    )
