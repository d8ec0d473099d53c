"""Hospital stays: type casting, cohort selection, and the discharge index."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lit,
    when,
    year,
)

from aftercare.functions.clinical import label_or_unknown, temporal_split
from aftercare.functions.parsing import as_label, as_time, as_whole
from aftercare.operators.frames import with_columns_no_pushdown
from aftercare.operators.lookup import Lookup
from aftercare.settings import Cohort

SILVER_COLUMNS = (
    "subject_id hadm_id admittime dischtime deathtime event_flag_mortality gender "
    "anchor_age anchor_year admityear duration_days age"
).split()
INDEX_COLUMNS = (
    "subject_id hadm_id admittime dischtime index_time age gender duration_days admityear dod split"
).split()
CATEGORY_COLUMNS = [
    "admission_type",
    "insurance",
    "marital_status",
    "race",
    "discharge_location",
]
CONTEXT_COLUMNS = [*CATEGORY_COLUMNS, "ward", "event_flag_mortality"]


def typed_admissions(admissions: DataFrame) -> DataFrame:
    """Parse the admission timestamps and add the context columns, keeping every row."""
    parsed = with_columns_no_pushdown(
        admissions, admittime=as_time("admittime"), dischtime=as_time("dischtime")
    )
    return with_typed_context(parsed).withColumn("deathtime", as_time("deathtime"))


def with_typed_context(admissions: DataFrame) -> DataFrame:
    """Add :data:`CONTEXT_COLUMNS` to raw admissions: normalised categories, ward and in-hospital mortality flag."""
    # Not every hospital's export includes the discharging ward.
    ward = label_or_unknown("ward") if "ward" in admissions.columns else lit("UNKNOWN")
    categories = {name: as_label(name) for name in CATEGORY_COLUMNS}
    return admissions.withColumns(
        categories
        | {"ward": ward, "event_flag_mortality": as_whole("hospital_expire_flag")}
    )


def with_patients(
    admissions: DataFrame, patients: DataFrame, how: str = "inner"
) -> DataFrame:
    """Parse admissions, join patients, and derive admission year, age and length of stay in midnights crossed."""
    demographics = with_columns_no_pushdown(
        patients, anchor_age=as_whole("anchor_age"), anchor_year=as_whole("anchor_year")
    )
    demographics = demographics.select(
        "subject_id",
        "gender",
        "anchor_age",
        "anchor_year",
        as_time("dod").cast("date").alias("dod"),
        lit(True).alias("has_patient"),
    )
    derived_columns = {
        "admityear": year("admittime"),
        "duration_days": datediff("dischtime", "admittime"),
        "age": expr(
            "try_cast(bigint(anchor_age) + year(admittime) - anchor_year AS INT)"
        ),
    }
    lookup = Lookup(demographics, "subject_id", sized_by=patients)
    return lookup.join(
        typed_admissions(admissions), "hadm_id", how, keys_from=admissions
    ).withColumns(derived_columns)


def in_cohort(cohort: Cohort) -> Column:
    """Return a predicate for completed adult stays that meet the minimum length. Null age or length doesn't match."""
    return (col("age") >= cohort.min_age) & (
        col("duration_days") >= cohort.min_stay_days
    )


def index_stays(
    admissions: DataFrame, patients: DataFrame, cohort: Cohort = Cohort()
) -> DataFrame:
    """Return the cohort's stays with all Silver and index columns."""
    return at_discharge(
        with_patients(admissions, patients).filter(in_cohort(cohort)), cohort
    )


def open_stays(
    admissions: DataFrame,
    patients: DataFrame,
    as_of: datetime,
    cohort: Cohort = Cohort(),
) -> DataFrame:
    """Return the stays of living adults that are open at ``as_of`` (UTC), using it as the discharge time.

    No minimum length of stay applies. Columns that are only known at discharge are dropped.
    """
    as_of_ts = lit(as_of.isoformat()).cast("timestamp")
    has_ended = (col("dischtime") <= as_of_ts) | (col("dod") < as_of_ts.cast("date"))
    is_open = (
        (col("age") >= cohort.min_age)
        & (col("admittime") <= as_of_ts)
        & ~has_ended.eqNullSafe(True)
    )
    stays = with_patients(admissions, patients).filter(is_open)
    snapshot = stays.withColumns(
        {"dischtime": as_of_ts, "duration_days": datediff(as_of_ts, "admittime")}
    )
    return at_discharge(snapshot, cohort).drop(
        "discharge_location", "event_flag_mortality", "deathtime", "dod"
    )


def at_discharge(stays: DataFrame, cohort: Cohort) -> DataFrame:
    """Add ``index_time`` (the discharge time, from which outcomes are measured) and the temporal ``split``."""
    return stays.withColumns(
        {"index_time": col("dischtime"), "split": temporal_split("admityear", cohort)}
    )


def stay_windows(stays: DataFrame, sized_by: DataFrame | None = None) -> Lookup:
    """Build a lookup of each index stay's timestamps and split, for joining to events."""
    return Lookup(
        stays.select("hadm_id", "admittime", "dischtime", "index_time", "split"),
        "hadm_id",
        sized_by,
    )


def stay_statistics(condition: Column) -> list[Column]:
    """Build in-hospital mortality and length-of-stay aggregates over the rows matching ``condition``."""
    duration_days = when(condition, col("duration_days"))
    mortality_rate = avg(when(condition, col("event_flag_mortality")))
    return [
        coalesce(mortality_rate * 100, lit(0.0)).alias("mortality_rate_pct"),
        F.min(duration_days).alias("min_days"),
        F.max(duration_days).alias("max_days"),
        avg(duration_days).alias("avg_days"),
    ]


def cohort_funnel(
    admissions: DataFrame, patients: DataFrame, cohort: Cohort = Cohort()
) -> DataFrame:
    """Return one row with the admission count after each cohort filter and the cohort statistics, in a single pass."""
    return with_patients(admissions, patients, "left").agg(
        count("*").alias("raw_count"),
        count("has_patient").alias("joined_count"),
        count_if(col("age") >= cohort.min_age).alias("adult_count"),
        count_if(in_cohort(cohort)).alias("final_count"),
        *stay_statistics(in_cohort(cohort)),
    )


def count_stays_by_recent_year(stays: DataFrame, num_years: int = 5) -> DataFrame:
    """Count the stays in each of the latest ``num_years`` admission years."""
    yearly_counts = stays.groupBy("admityear").agg(count("*").alias("stay_count"))
    return yearly_counts.orderBy(desc("admityear")).limit(num_years)
