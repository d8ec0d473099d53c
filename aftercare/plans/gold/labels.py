"""Gold jobs for the admission index and outcome labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aftercare.operators import admissions, labels
from aftercare.plans.job import Job
from aftercare.plans.tables import TableResolver
from aftercare.sources import catalog
from aftercare.sources.lake import Source


def admission_index(spark: SparkSession, source: Source) -> DataFrame:
    """Write one row per completed adult stay, indexed at discharge time, with its temporal split."""
    with Job("admission_index", spark, source) as job:
        return job.write(
            catalog.ADMISSION_INDEX, job.derived_stays.select(admissions.INDEX_COLUMNS)
        )


def readmission_label(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 30-day readmission event and time per discharge, based on the subject's next indexed stay."""
    tables = TableResolver(spark, source)
    return labels.with_readmission(tables.index, tables.source("admissions")).select(
        labels.READMISSION_COLUMNS
    )


def readmission_label_asof(spark: SparkSession, source: Source) -> DataFrame:
    """Label readmissions using the first admission after discharge, so overlapping or short stays can't mask them."""
    tables = TableResolver(spark, source)
    labelled_df = labels.with_readmission_after_discharge(
        tables.index, tables.source("admissions")
    )
    return labelled_df.select(labels.READMISSION_COLUMNS)


def mortality_label(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 12-month mortality event and time per discharge."""
    return labels.with_mortality(TableResolver(spark, source).index).select(
        labels.MORTALITY_COLUMNS
    )


def inhospital_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return in-hospital survival and readmission labels, measured from admission instead of discharge."""
    stays_df = labels.with_inhospital_survival(
        TableResolver(spark, source).labelled_stays
    )
    return labels.with_short_stay_readmission(stays_df).select(
        labels.INHOSPITAL_COLUMNS
    )
