"""Tables for the management and clinical dashboards.

Scored stays have ``ward``, ``readmission_risk`` and ``mortality_risk`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    desc,
    expr,
    greatest,
    isnotnull,
    to_date,
    trunc,
    unix_date,
    when,
)

from aftercare.functions.clinical import risk_level
from aftercare.operators.ordered import with_row_number
from aftercare.settings import DischargeOptions, RiskThresholds

STATUSES = ("Stable", "Checking", "Intervention")
WORKLIST_SIGNALS = ("sbp", "spo2", "hr", "temperature")

_DAYS_PER_PART = 100


def _max_risk() -> Column:
    return greatest("readmission_risk", "mortality_risk")


def risk_rollup(
    scored_stays: DataFrame,
    group_columns: Sequence[str | Column],
    thresholds: RiskThresholds,
) -> DataFrame:
    """Aggregate risk-level counts, follow-up load, expected readmission rate and actual mortality rate per group."""
    max_risk = _max_risk()
    follow_up_count = count_if(max_risk >= thresholds.high)
    return scored_stays.groupBy(*group_columns).agg(
        count("*").alias("stay_count"),
        count_if(col("readmission_risk") >= thresholds.high).alias("high_readmission"),
        count_if(col("mortality_risk") >= thresholds.high).alias("high_mortality"),
        follow_up_count.alias("follow_up_count"),
        count_if((max_risk >= thresholds.medium) & (max_risk < thresholds.high)).alias(
            "medium_count"
        ),
        count_if(max_risk < thresholds.medium).alias("low_count"),
        (follow_up_count / count("*")).alias("high_risk_rate"),
        avg("readmission_risk").alias("expected_readmission_rate"),
        avg("mortality_event_12m").alias("actual_mortality_rate"),
    )


def worklist(
    scored_stays: DataFrame, latest_vitals: DataFrame, thresholds: RiskThresholds
) -> DataFrame:
    """Rank discharges per ward and day by the higher of their two risks, and join the latest vital signs."""
    discharges = scored_stays.withColumns(
        {"discharge_date": to_date("index_time"), "urgency": _max_risk()}
    )
    base_columns = ["hadm_id", "subject_id", "discharge_date", "ward"]
    risk_columns = ["readmission_risk", "mortality_risk"]
    ranked = with_row_number(
        discharges.select(*base_columns, *risk_columns, "urgency"),
        groups=["ward", "discharge_date"],
        order=[desc("urgency"), "hadm_id"],
        output="priority",
    )
    return ranked.join(latest_vitals, "hadm_id", "left").select(
        *base_columns,
        col("priority").cast("int"),
        *risk_columns,
        risk_level(col("urgency"), thresholds, STATUSES).alias("status"),
        *WORKLIST_SIGNALS,
    )


def inpatient_worklist(
    scored_stays: DataFrame, thresholds: RiskThresholds
) -> DataFrame:
    """Add ``priority`` within the ward and ``status`` from each stay's higher risk. Both are null if it is unscored."""
    stays = scored_stays.withColumn("urgency", _max_risk())
    ranked = with_row_number(
        stays, groups=["ward"], order=[desc("urgency"), "hadm_id"], output="priority"
    )
    priority = when(isnotnull("urgency"), col("priority").cast("int"))
    return ranked.withColumns(
        {
            "priority": priority,
            "status": risk_level(col("urgency"), thresholds, STATUSES),
        }
    )


def option_demand(stays: DataFrame, options: DischargeOptions) -> DataFrame:
    """Count stays per ward and month by ``proposed_option``, and those where it differs from the actual plan."""
    proposed = col("proposed_option")
    return stays.groupBy(
        "ward", trunc("index_time", "month").alias("discharge_month")
    ).agg(
        count("*").alias("stay_count"),
        *(
            count_if(proposed == location).alias(f"proposed_{name}")
            for name, location in asdict(options).items()
        ),
        expr("count_if(NOT proposed_option <=> discharge_location) AS changed_count"),
    )


def census(typed_admissions: DataFrame) -> DataFrame:
    """Count active stays, patients, admissions, discharges and deaths per ward and day."""
    stays = typed_admissions.filter("dischtime >= admittime").selectExpr(
        "ward",
        "subject_id",
        "event_flag_mortality",
        "date(admittime) AS first_day",
        "date(dischtime) AS last_day",
    )
    # A mistyped year can make a stay span millions of days. Repartition all but its first chunk to avoid skew.
    chunk_starts = (
        f"sequence(unix_date(first_day), unix_date(last_day), {_DAYS_PER_PART})"
    )
    extra_chunks = stays.selectExpr("*", f"explode({chunk_starts}) AS start").filter(
        "start > unix_date(first_day)"
    )
    chunks = stays.withColumn("start", unix_date("first_day")).union(
        extra_chunks.repartition("subject_id", "start")
    )
    day = expr(
        f"explode(sequence(start, least(start + {_DAYS_PER_PART - 1}, unix_date(last_day))))"
    )
    stay_days = chunks.withColumn("day", day).withColumn(
        "census_date", date_from_unix_date("day")
    )
    return stay_days.groupBy("ward", "census_date").agg(
        count("*").alias("stay_count"),
        count_distinct("subject_id").alias("patient_count"),
        expr("count_if(census_date = first_day) AS admitted"),
        expr("count_if(census_date = last_day) AS discharged"),
        expr("count_if(census_date = last_day AND event_flag_mortality = 1) AS deaths"),
    )


def daily_risk_counts(
    scored_requests: DataFrame, thresholds: RiskThresholds
) -> DataFrame:
    """Aggregate request counts by risk level and mean risk per day and task. Also supports streaming input."""
    level = risk_level(col("risk"), thresholds)
    return scored_requests.groupBy(
        to_date("requested_at").alias("request_date"), "task"
    ).agg(
        count("*").alias("request_count"),
        *(
            count_if(level == name).alias(f"{name}_count")
            for name in ("low", "medium", "high")
        ),
        avg("risk").alias("mean_risk"),
    )
