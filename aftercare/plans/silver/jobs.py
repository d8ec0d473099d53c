"""Silver jobs for the structured tables. Intermediate row counts are collected during the write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from aftercare.operators import admissions, diagnoses, eicu, signals
from aftercare.plans.job import Job
from aftercare.plans.tables import TableResolver
from aftercare.session import run_in_parallel
from aftercare.sources import catalog
from aftercare.sources.lake import Source


def silver_admissions(spark: SparkSession, source: Source) -> DataFrame:
    """Write the typed table of adult stays used by all downstream jobs."""
    with Job("silver_admissions", spark, source) as job:
        raw_df = job.counted("input_rows", job.source("admissions"))
        matched_df = job.counted(
            "matched_rows", admissions.with_patients(raw_df, job.source("patients"))
        )
        stays_df = matched_df.filter(admissions.in_cohort(job.settings.cohort)).select(
            admissions.SILVER_COLUMNS
        )
        out_df = job.write(
            catalog.SILVER_ADMISSIONS,
            job.measured(stays_df, *admissions.stay_statistics(lit(True))),
        )
        job.report(
            newest_years=dict(admissions.count_stays_by_recent_year(out_df).collect())
        )
        return out_df


def silver_vitals_24h(spark: SparkSession, source: Source) -> DataFrame:
    """Write summary statistics of plausible vital signs for the first 24 hours of each stay."""
    with Job("silver_vitals_24h", spark, source) as job:
        events_df = job.source("chartevents")
        job.report(input_rows=events_df.count())
        readings_df = job.counted(
            "item_rows", job.vital_readings().select(signals.READING_COLUMNS)
        )
        in_window_df = signals.filter_to_stay_window(
            readings_df, job.windows, job.settings.window_hours, events_df
        )
        return job.write(
            catalog.SILVER_VITALS,
            signals.summarise_vitals(job.counted("window_rows", in_window_df)),
        )


def silver_labs_24h(spark: SparkSession, source: Source) -> DataFrame:
    """Write summary statistics and the latest result of ten key labs for the first 24 hours of each stay."""
    with Job("silver_labs_24h", spark, source) as job:
        events_df = job.source("labevents")
        job.report(input_rows=events_df.count())
        labs_df = job.counted(
            "item_rows",
            job.lab_results().select(*signals.READING_COLUMNS, "labevent_id"),
        )
        in_window_df = signals.filter_to_stay_window(
            labs_df, job.windows, job.settings.window_hours, events_df
        )
        out_df = job.write(catalog.SILVER_LABS, signals.summarise_labs(in_window_df))
        job.report(stays_with_labs=job.record.row_count)
        return out_df


def silver_diagnoses(spark: SparkSession, source: Source) -> DataFrame:
    """Write normalised diagnosis codes, flagging primary diagnoses and adding ICD-10 chapters."""
    with Job("silver_diagnoses", spark, source) as job:
        return job.write(
            catalog.SILVER_DIAGNOSES,
            diagnoses.clean_diagnoses(job.source("diagnoses_icd")),
        )


def silver_eicu_harmonized(spark: SparkSession, source: Source) -> DataFrame:
    """Write eICU stays and first-day vital signs, mapped to the hospital's column names."""
    with Job("silver_eicu_harmonized", spark, source) as job:
        table_names = [
            export.name for export in catalog.select_exports([catalog.ICU_NETWORK])
        ]
        job.report(
            input_rows=dict(
                run_in_parallel(
                    spark, lambda name: (name, job.source(name).count()), table_names
                )
            )
        )
        stays_df = eicu.harmonize(
            job.unit_stays, job.source("eicu_diagnosis"), job.source("eicu_medication")
        )
        stays_with_vitals_expr = expr(
            f"count_if({eicu.HAS_VITALS}) AS stays_with_vitals"
        )
        return job.write(
            catalog.SILVER_EICU, job.measured(stays_df, stays_with_vitals_expr)
        )


def vitals_whole_stay(spark: SparkSession, source: Source) -> DataFrame:
    """Return vital-sign statistics per stay, from admission to discharge."""
    tables = TableResolver(spark, source)
    return tables.vitals_of(tables.windows, hours=None)


def labs_whole_stay(spark: SparkSession, source: Source) -> DataFrame:
    """Return lab statistics per stay, from admission to discharge, with the latest result of each lab."""
    tables = TableResolver(spark, source)
    return tables.labs_of(tables.windows, hours=None)


def diagnosis_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the primary diagnosis, chapter flags and comorbidity counts per admission."""
    return diagnoses.diagnosis_features(TableResolver(spark, source).diagnoses)
