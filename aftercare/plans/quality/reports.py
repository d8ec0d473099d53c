"""Data quality reports for each layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from aftercare.functions.parsing import as_label, as_number, as_time, as_whole
from aftercare.models.features import GENDER, select_features
from aftercare.operators import admissions, eicu, integrity, notes, quality, signals
from aftercare.operators.frames import union_all
from aftercare.plans.job import Job
from aftercare.plans.tables import TableResolver
from aftercare.sources import catalog
from aftercare.sources.lake import Source
from aftercare.sources.parquet import materialise

# String columns that are cast in Silver, mapped to their parsers.
TYPED_COLUMNS = {
    "admissions": {
        "admittime": as_time,
        "dischtime": as_time,
        "deathtime": as_time,
        "hospital_expire_flag": as_whole,
    },
    "patients": {"anchor_age": as_whole, "anchor_year": as_whole, "dod": as_time},
    "chartevents": {"charttime": as_time, "valuenum": as_number},
    "labevents": {"charttime": as_time, "valuenum": as_number},
    "diagnoses_icd": {"seq_num": as_whole, "icd_version": as_whole},
}

EVENT_TABLES = ("chartevents", "labevents")


def _union_table_reports(reports: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        report_df.select(lit(name).alias("table_name"), "*")
        for name, report_df in reports.items()
    )


def cast_failure_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw values in each column that fail to cast to the Silver type."""
    tables = TableResolver(spark, source)
    return _union_table_reports(
        {
            name: quality.count_cast_failures(tables.source(name), parsers)
            for name, parsers in TYPED_COLUMNS.items()
        }
    )


def chart_item_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Report each charted item's dictionary entry, volume and value range, to help choose items and limits."""
    tables = TableResolver(spark, source)
    return quality.summarise_item_usage(
        tables.source("chartevents"), tables.source("d_items")
    )


def signal_quantiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate value quantiles per chart and lab item, to help set plausibility limits."""
    tables = TableResolver(spark, source)
    return _union_table_reports(
        {
            name: quality.compute_item_quantiles(tables.source(name))
            for name in EVENT_TABLES
        }
    )


def distinct_counts_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct patients, admissions, items and codes in the large tables as a post-ingestion check."""
    tables = TableResolver(spark, source)
    codes = {name: col("itemid") for name in EVENT_TABLES} | {
        "diagnoses_icd": as_label("icd_code").alias("icd_code")
    }
    key_dfs = {
        name: tables.source(name).select("subject_id", "hadm_id", code)
        for name, code in codes.items()
    }
    return _union_table_reports(
        {name: quality.estimate_distinct_counts(df) for name, df in key_dfs.items()}
    )


def silver_admissions_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Report admission counts after each Silver build step, plus mortality rate and length-of-stay statistics."""
    tables = TableResolver(spark, source)
    return admissions.cohort_funnel(
        tables.source("admissions"), tables.source("patients"), tables.settings.cohort
    )


def admityear_top5(spark: SparkSession, source: Source) -> DataFrame:
    """Count Silver stays for each of the five most recent admission years."""
    return admissions.count_stays_by_recent_year(
        TableResolver(spark, source).silver_admissions, 5
    )


def silver_vitals_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Report row counts after each filter, the missing rate and the range of retained values per vital sign."""
    tables = TableResolver(spark, source)
    funnel_df = quality.compute_signal_funnel(
        tables.source("chartevents"),
        tables.vital_readings(),
        tables.windows,
        signals.VITAL_SIGNS,
        tables.settings.window_hours,
    )
    return funnel_df.select(
        *"signal input_rows item_rows window_rows kept_rows stays_with_signal complete_stays".split(),
        *"missing_rate min_value max_value".split(),
    )


def silver_labs_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Report row counts after each filter and the missing rate per lab."""
    tables = TableResolver(spark, source)
    funnel_df = quality.compute_signal_funnel(
        tables.source("labevents"),
        tables.lab_results(),
        tables.windows,
        signals.LABS,
        tables.settings.window_hours,
    )
    return funnel_df.selectExpr(
        "signal AS lab",
        *"input_rows item_rows outpatient_rows kept_rows".split(),
        "stays_with_signal AS stays_with_lab",
        "stays_with_any AS stays_with_any_lab",
        "missing_rate",
    )


def silver_diagnoses_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Report diagnosis volume, distinct admissions and codes, and primary and unmapped codes per ICD version."""
    return quality.compute_diagnosis_metrics(TableResolver(spark, source).diagnoses)


def eicu_hospital_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report stays, monitor rows and missing vital signs per eICU hospital."""
    return eicu.hospital_report(TableResolver(spark, source).unit_stays)


def note_token_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the distribution of tokens per note after cleaning. Dropped notes count as 0 tokens."""
    return notes.compute_token_distribution(
        TableResolver(spark, source).tokenized_notes
    )


def gold_feature_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Write the missing rate and distribution of every numeric Gold feature in each split."""
    with Job("gold_feature_profile", spark, source) as job:
        features = select_features(job.gold, without=[GENDER])
        return job.write(
            catalog.FEATURE_PROFILE, quality.profile_features(job.gold, features)
        )


def feature_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fraction of stays covered by each feature source, per split."""
    tables = TableResolver(spark, source)
    has_primary_expr = "primary_icd_code IS NOT NULL AS primary_diagnosis"
    source_dfs = [
        tables.vitals.selectExpr("hadm_id", "true AS vitals"),
        tables.labs.selectExpr("hadm_id", "true AS labs"),
        tables.diagnoses.selectExpr("hadm_id", "true AS diagnoses", has_primary_expr),
        tables.clean_notes.selectExpr("hadm_id", "true AS notes"),
    ]
    return quality.compute_source_coverage(tables.index, source_dfs)


def event_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute readmission and mortality rates by split and admission year."""
    tables = TableResolver(spark, source)
    return quality.compute_event_rates(
        tables.with_labels(tables.index, tables.source("admissions"))
    )


def leakage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit readings, lab results and notes for post-discharge data leakage."""
    tables = TableResolver(spark, source)
    timestamped_dfs = {
        name: tables.source(name) for name in (*EVENT_TABLES, "discharge_notes")
    }
    return quality.audit_leakage(timestamped_dfs, tables.windows)


def source_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit all source foreign keys and write rows that are orphaned or reference another patient's stay."""
    with Job("source_integrity_audit", spark, source) as job:
        key_audit_df = materialise(integrity.audit_foreign_keys(job.source))
        job.write(
            catalog.FOREIGN_KEY_VIOLATIONS,
            integrity.find_foreign_key_violations(job.source, key_audit_df),
        )
        return integrity.summarise_foreign_keys(key_audit_df)
