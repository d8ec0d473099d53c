"""Reports for managers and clinicians: risk per ward, worklists, and the demand for beds, care and drugs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from aftercare.operators import admissions, dashboard, eicu, gold, scoring
from aftercare.plans.scoring.scorer import Scorer, enable_trained_models
from aftercare.plans.tables import TableResolver
from aftercare.sources.lake import Source
from aftercare.sources.parquet import materialise
from aftercare.tasks import READMISSION, TASKS


def ward_risk_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate high-risk patients, follow-up load, expected readmissions and observed mortality by ward."""
    scorer = Scorer(TableResolver(spark, source))
    return dashboard.risk_rollup(
        scorer.scored_stays(labelled=True, with_ward=True), ["ward"], scorer.cuts
    )


def monthly_risk_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the :func:`ward_risk_rollup` metrics for the whole hospital by discharge month."""
    scorer = Scorer(TableResolver(spark, source))
    month = trunc("index_time", "month").alias("discharge_month")
    return dashboard.risk_rollup(
        scorer.scored_stays(labelled=True), [month], scorer.cuts
    )


def discharge_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """Rank discharges by urgency per ward and day, with both risks, the latest vital signs and a status."""
    tables = TableResolver(spark, source)
    vitals = tables.latest_vitals(tables.windows, dashboard.WORKLIST_SIGNALS)
    return dashboard.worklist(
        Scorer(tables).scored_stays(with_ward=True), vitals, tables.settings.risk_cuts
    )


def current_inpatient_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each ward's inpatients by urgency, scored by the saved survival models as if discharged at the as-of time.

    The as-of time is ``settings.worklist_moment`` (default: now), and anything charted later is excluded. Diagnoses
    and the discharge location aren't known yet and are treated as missing. Risks, priorities and statuses are only
    populated if both models are available.
    """
    tables = TableResolver(spark, enable_trained_models(spark, source))
    settings = tables.settings
    models = Scorer(tables, require_all=False).models
    as_of = (
        datetime.fromisoformat(settings.worklist_moment)
        if settings.worklist_moment
        else datetime.now(UTC)
    )
    stays = admissions.open_stays(
        tables.source("admissions"), tables.source("patients"), as_of, settings.cohort
    )
    stays = materialise(
        stays.withColumns(
            {"as_of": col("index_time"), gold.LENGTH_OF_STAY: col("duration_days")}
        )
    )

    windows = admissions.stay_windows(stays)
    for features in (
        tables.vitals_of(windows, settings.window_hours).select(
            "hadm_id", *gold.VITAL_FEATURES
        ),
        tables.labs_of(windows, settings.window_hours).select(
            "hadm_id", *gold.LAB_FEATURES
        ),
        tables.latest_vitals(windows, dashboard.WORKLIST_SIGNALS),
    ):
        stays = stays.join(features, "hadm_id", "left")
    risk_columns = [task.risk_column for task in TASKS]
    unscored = stays.withColumns(dict.fromkeys(risk_columns, lit(None).cast("double")))
    scored = materialise(
        scoring.with_risks(stays, models) if len(models) == len(TASKS) else unscored
    )
    return dashboard.inpatient_worklist(scored, settings.risk_cuts).select(
        *(
            "hadm_id",
            "subject_id",
            "as_of",
            "ward",
            "priority",
            *risk_columns,
            "status",
            *dashboard.WORKLIST_SIGNALS,
        ),
        *("age", gold.LENGTH_OF_STAY, *gold.VITAL_FEATURES, *gold.LAB_FEATURES),
    )


def discharge_option_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Count the stays for which each discharge option has the lowest readmission risk, per ward and month."""
    scorer = Scorer(TableResolver(spark, source))
    stays = scorer.inputs(with_ward=True)
    model = scorer.model(READMISSION)
    return dashboard.option_demand(
        scoring.with_proposed_option(stays, model, scorer.options.locations),
        scorer.options,
    )


def inpatient_census(spark: SparkSession, source: Source) -> DataFrame:
    """Count inpatients, admissions, discharges and deaths per ward and day, with no age or length-of-stay filter."""
    return dashboard.census(
        admissions.typed_admissions(TableResolver(spark, source).source("admissions"))
    )


def drug_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate demand by drug and hospital across the eICU network."""
    tables = TableResolver(spark, source)
    return eicu.drug_demand(
        tables.source("eicu_medication"), eicu.unit_stays(tables.source("eicu_patient"))
    )
