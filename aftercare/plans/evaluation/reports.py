"""Evaluation metrics for the discharge risk scores per task and split, and observed survival for comparison."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit, when

from aftercare.operators import labels, metrics, scoring
from aftercare.operators.concordance import approximate_concordance, concordance
from aftercare.operators.kaplan_meier import (
    kaplan_meier,
    build_life_table,
    fill_missing_days,
)
from aftercare.plans.scoring.scorer import Scorer
from aftercare.plans.tables import TableResolver
from aftercare.sources.lake import Source
from aftercare.tasks import TASKS

GROUPS = ["task", "split"]

_ESTIMATE_COLUMNS = ["survival", "ci_lower", "ci_upper"]


def _get_scores(spark: SparkSession, source: Source) -> DataFrame:
    return Scorer(TableResolver(spark, source)).scores()


def concordance_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact concordance index (C-index) of the risks against the censored event times."""
    return concordance(_get_scores(spark, source), GROUPS).drop("event_count")


def concordance_index_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Approximate the C-index to within 0.005 per admission year, to monitor model performance over time."""
    return approximate_concordance(_get_scores(spark, source), ["task", "admityear"])


def horizon_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute ROC AUC, average precision and Brier score at the 30-day and 12-month horizons."""
    return metrics.ranking_metrics(_get_scores(spark, source), GROUPS)


def roc_pr_points(spark: SparkSession, source: Source) -> DataFrame:
    """Return every point of the ROC and precision-recall curves."""
    return metrics.compute_roc_pr_points(_get_scores(spark, source), GROUPS).drop(
        "threshold"
    )


def calibration_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compare predicted and observed risk at the horizon by decile."""
    return metrics.compute_calibration(
        _get_scores(spark, source), GROUPS, tie_breaker="hadm_id"
    )


def threshold_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute sensitivity and specificity at each risk level threshold."""
    scorer = Scorer(TableResolver(spark, source))
    return metrics.compute_confusion_matrix(
        scorer.scores(), GROUPS, asdict(scorer.cuts)
    )


def score_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a 30-bin histogram of predicted risk for stays with and without the event."""
    return metrics.compute_risk_histogram(
        _get_scores(spark, source), [*GROUPS, "event"]
    )


def integrated_brier(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Brier score and its cumulative mean at every point of the survival curves."""
    scorer = Scorer(TableResolver(spark, source))
    return metrics.compute_brier_over_time(
        scoring.compute_survival_points(scorer.scores(), scorer.curves), GROUPS
    )


def inhospital_km_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate in-hospital Kaplan-Meier survival and its confidence band on the train split."""
    stays = labels.with_inhospital_survival(TableResolver(spark, source).stays)
    labelled_train = stays.filter("split = 'train' AND event_observed IS NOT NULL")
    curve = kaplan_meier(
        build_life_table(labelled_train, ["split"], col("time_days"), "event_observed"),
        ["split"],
    )
    months = (col("time_days") / labels.INHOSPITAL_DAYS_PER_MONTH).alias("time_months")
    return curve.select(
        "time_days", months, "at_risk", "events", "censored", *_ESTIMATE_COLUMNS
    )


def postdischarge_km_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily post-discharge Kaplan-Meier survival for both outcomes, overall and by discharge option."""
    tables = TableResolver(spark, source)
    location = col("discharge_location")
    option = when(
        location.isin(tables.settings.discharge_options.locations), location
    ).otherwise("OTHER")
    stays = tables.labelled_stays.withColumn(
        "cohort", explode(array(lit("ALL"), option))
    )
    outcomes = scoring.unpivot_tasks(
        stays,
        TASKS,
        ["cohort"],
        lambda task: scoring.get_outcome_columns(task)
        | {"horizon": str(task.horizon_days)},
    )
    group_columns = ["task", "cohort", "horizon"]
    life_table = build_life_table(
        outcomes, group_columns, expr("int(ceil(time_days))"), "event"
    )
    curves = kaplan_meier(
        fill_missing_days(life_table, group_columns, col("horizon")), group_columns
    )
    return curves.select(
        "task", "cohort", "time_days", "at_risk", "events", *_ESTIMATE_COLUMNS
    )
