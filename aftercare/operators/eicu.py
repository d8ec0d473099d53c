"""Harmonization of the eICU tables to the hospital's column names and units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, trim, when

from aftercare.functions.clinical import label_or_unknown
from aftercare.functions.parsing import normalize_keyword, as_number, as_whole
from aftercare.operators.signals import (
    VITAL_SIGNS,
    VITAL_STATISTICS,
    null_outside_limits,
    build_signal_aggregates,
)
from aftercare.settings import Limits

STAY_KEY = "stay_id_eicu"

# The monitor column that holds each vital sign.
MONITOR_COLUMNS = {
    "sbp": "systemicsystolic",
    "spo2": "sao2",
    "hr": "heartrate",
    "temperature": "temperature",
    "resp_rate": "respiration",
}

# eICU masks the exact age of its oldest patients with this placeholder.
MASKED_AGE_TEXT, MASKED_AGE = "> 89", 90

_VITAL_COUNTS = [f"{signal}_count" for signal in VITAL_SIGNS]
HAS_VITALS = f"{' + '.join(_VITAL_COUNTS)} > 0"


def unit_stays(patients: DataFrame) -> DataFrame:
    """Return one row per unit stay, with age, gender and in-hospital mortality in the hospital's encoding."""
    age = when(trim("age") == MASKED_AGE_TEXT, MASKED_AGE).otherwise(as_whole("age"))
    gender = normalize_keyword("gender")
    status = normalize_keyword("hospitaldischargestatus")
    return patients.select(
        col("patientunitstayid").alias(STAY_KEY),
        "uniquepid",
        "hospitalid",
        age.alias("age"),
        when(gender == "male", "M").when(gender == "female", "F").alias("gender"),
        when(status == "expired", 1)
        .when(status == "alive", 0)
        .alias("event_flag_mortality"),
    )


def with_vitals(
    stays: DataFrame, readings: DataFrame, limits: Limits, window_hours: int | None
) -> DataFrame:
    """Add vital sign statistics for each stay's first ``window_hours``, and its total reading count ``vital_rows``.

    Offsets are minutes since unit admission, so readings can be aggregated before the join.
    """
    offset = col("offset")
    in_window = (
        offset >= 0
        if window_hours is None
        else (offset >= 0) & (offset < window_hours * 60)
    )
    vitals = readings.withColumn("offset", as_whole("observationoffset")).select(
        col("patientunitstayid").alias(STAY_KEY),
        *(
            when(in_window, as_number(column)).alias(signal)
            for signal, column in MONITOR_COLUMNS.items()
        ),
    )
    aggregates = [
        column
        for signal in VITAL_SIGNS
        for column in build_signal_aggregates(
            signal, VITAL_STATISTICS, value=null_outside_limits(signal, signal, limits)
        )
    ]
    summary = vitals.groupBy(STAY_KEY).agg(*aggregates, count("*").alias("vital_rows"))
    return stays.join(summary, STAY_KEY, "left").fillna(
        0, [*_VITAL_COUNTS, "vital_rows"]
    )


def harmonize(
    stays_with_vitals: DataFrame, diagnoses: DataFrame, medications: DataFrame
) -> DataFrame:
    """Build the Silver table of stays with vital signs, diagnosis counts and medication order counts."""
    harmonized = stays_with_vitals.drop("event_flag_mortality", "vital_rows")
    for count_column, df in (
        ("diagnosis_count", diagnoses),
        ("medication_count", medications),
    ):
        counts = df.groupBy(col("patientunitstayid").alias(STAY_KEY)).agg(
            count("*").alias(count_column)
        )
        harmonized = harmonized.join(counts, STAY_KEY, "left").fillna(0, [count_column])
    return harmonized


def hospital_report(stays_with_vitals: DataFrame) -> DataFrame:
    """Report stay, patient and reading counts per hospital, and the fraction of stays missing each vital sign."""
    return stays_with_vitals.groupBy("hospitalid").agg(
        count("*").alias("stay_count"),
        count_distinct("uniquepid").alias("person_count"),
        F.sum("vital_rows").alias("vital_rows"),
        expr(f"count_if({HAS_VITALS}) AS stays_with_vitals"),
        *(
            expr(f"avg(int({signal}_count = 0)) AS {signal}_missing_rate")
            for signal in VITAL_SIGNS
        ),
    )


def drug_demand(medications: DataFrame, stays: DataFrame) -> DataFrame:
    """Count non-cancelled orders per hospital and drug, with the number and fraction of stays that had one."""
    orders = medications.filter(
        ~normalize_keyword("drugordercancelled").eqNullSafe("yes")
    )
    per_stay = orders.groupBy(
        col("patientunitstayid").alias(STAY_KEY),
        label_or_unknown("drugname").alias("drug"),
    ).count()
    per_drug = (
        per_stay.join(stays, STAY_KEY)
        .groupBy("hospitalid", "drug")
        .agg(F.sum("count").alias("order_count"), count("*").alias("stay_count"))
    )
    per_hospital = stays.groupBy("hospitalid").agg(count("*").alias("hospital_stays"))
    return per_drug.join(per_hospital, "hospitalid").selectExpr(
        "hospitalid",
        "drug",
        "order_count",
        "stay_count",
        "stay_count / hospital_stays AS stay_share",
    )
