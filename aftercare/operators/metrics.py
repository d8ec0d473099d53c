"""Evaluation metrics for binary risk predictions and survival curves.

Input rows have a ``risk`` and an ``event`` of 0 or 1. Every metric is exact and is computed per group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lag, product, try_divide

from aftercare.functions.sql import double_literal
from aftercare.operators.ordered import with_running_totals
from aftercare.session import checkpoint
from aftercare.tasks import MIN_ROWS

_RISK_MILLIONTHS_SQL = "int(rint(risk * 1000000))"


def _compute_threshold_counts(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count true and false positives using each distinct risk as an inclusive threshold."""
    counts_by_risk = scores.groupBy(*groups, "risk").agg(
        F.expr("count_if(event = 1) AS events"), F.expr("count_if(event = 0) AS others")
    )
    return with_running_totals(
        counts_by_risk, groups, [desc("risk")], ["events", "others"]
    ).selectExpr(
        "*",
        "events_before + events AS true_positives",
        "others_before + others AS false_positives",
    )


def ranking_metrics(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute ROC AUC, average precision and Brier score.

    The metrics are null for a group that is too small, has only one class, or has null risks because no model
    could be fitted.
    """
    is_defined = f"sum(events + others) >= {MIN_ROWS} AND sum(events) > 0 AND sum(others) > 0 AND count(risk) > 0"
    metrics = {
        "auc": "sum(others * (events_before + events / 2)) / sum(events) / sum(others)",
        "average_precision": "sum(events * (true_positives / (true_positives + false_positives))) / sum(events)",
        "brier": "sum(events * (1 - risk) * (1 - risk) + others * risk * risk) / sum(events + others)",
    }
    return (
        _compute_threshold_counts(scores, groups)
        .groupBy(*groups)
        .agg(
            F.expr("sum(events + others) AS row_count"),
            F.expr("sum(events) AS positives"),
            *(
                F.expr(f"IF({is_defined}, {expr}, NULL) AS {name}")
                for name, expr in metrics.items()
            ),
        )
    )


def compute_roc_pr_points(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute all ROC and precision-recall curve points for groups whose ranking metrics are defined."""
    is_defined = f"events_total + others_total >= {MIN_ROWS} AND events_total > 0 AND others_total > 0"
    points = _compute_threshold_counts(
        scores.filter("risk IS NOT NULL"), groups
    ).filter(is_defined)
    return points.selectExpr(
        *groups,
        "risk AS threshold",
        f"{_RISK_MILLIONTHS_SQL} AS threshold_millionths",
        "true_positives",
        "false_positives",
        "true_positives / events_total AS tpr",
        "false_positives / others_total AS fpr",
        "true_positives / (true_positives + false_positives) AS precision",
    )


def compute_calibration(
    scores: DataFrame, groups: Sequence[str], tie_breaker: str
) -> DataFrame:
    """Compare predicted risk with the observed event rate per decile, numbered by ascending risk."""
    rows = scores.selectExpr(*groups, "risk", "event", tie_breaker, "1 AS rows")
    ranked = with_running_totals(rows, groups, ["risk", tie_breaker], ["rows"])
    return ranked.groupBy(
        *groups, F.expr("int(10 * rows_before DIV rows_total) + 1 AS decile")
    ).agg(
        count("*").alias("row_count"),
        F.sum("event").alias("events"),
        F.min("risk").alias("min_risk"),
        F.max("risk").alias("max_risk"),
        avg("risk").alias("mean_risk"),
        avg("event").alias("observed_rate"),
    )


def compute_confusion_matrix(
    scores: DataFrame, groups: Sequence[str], thresholds: Mapping[str, float]
) -> DataFrame:
    """Compute the confusion matrix, sensitivity and specificity at each named threshold (inclusive)."""
    counts_template = """struct(
        '{0}' AS cut,
        {1} AS threshold,
        count_if(risk >= {1} AND event = 1) AS true_positives,
        count_if(risk >= {1} AND event = 0) AS false_positives,
        count_if(risk < {1} AND event = 1) AS false_negatives,
        count_if(risk < {1} AND event = 0) AS true_negatives)"""
    counts_sql = ", ".join(
        counts_template.format(name, double_literal(cutoff))
        for name, cutoff in thresholds.items()
    )
    return (
        scores.groupBy(*groups)
        .agg(F.expr(f"array({counts_sql}) AS cuts"))
        .selectExpr(*groups, "inline(cuts)")
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_negatives) AS sensitivity",
            "try_divide(true_negatives, true_negatives + false_positives) AS specificity",
        )
    )


def summarise_flagged_groups(
    scores: DataFrame, groups: Sequence[str], thresholds: Mapping[str, float]
) -> DataFrame:
    """Summarise the rows at or above each named threshold (``risk_group``), with sensitivity and specificity."""
    flags = [
        f"struct('{name}' AS risk_group, risk >= {double_literal(cutoff)} AS flag)"
        for name, cutoff in thresholds.items()
    ]
    metrics = {
        "row_count": "count_if(flag)",
        "events": "count_if(flag AND event = 1)",
        "min_risk": "min(risk) FILTER (WHERE flag)",
        "max_risk": "max(risk) FILTER (WHERE flag)",
        "mean_risk": "avg(risk) FILTER (WHERE flag)",
        "observed_rate": "avg(event) FILTER (WHERE flag)",
        "sensitivity": "avg(int(flag)) FILTER (WHERE event = 1)",
        "specificity": "avg(int(NOT flag)) FILTER (WHERE event = 0)",
    }
    flagged = scores.selectExpr(
        *groups, "risk", "event", f"inline(array({', '.join(flags)}))"
    )
    return flagged.groupBy(*groups, "risk_group").agg(
        *(F.expr(expr).alias(name) for name, expr in metrics.items())
    )


def compute_survival_by_risk_level(
    curves: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Compare observed and mean predicted survival by day, per ``risk_level`` and for ``all`` levels combined.

    ``curves`` has one row per stay, censored at the horizon only, with a ``survival_function`` on a daily grid.
    """
    points = curves.selectExpr(
        *groups,
        "risk_level",
        "time_days",
        "event",
        "inline(survival_function) AS (day, s_t)",
    )
    daily_totals = points.groupBy(*groups, "risk_level", "day").agg(
        count("*").alias("stays"),
        F.expr("count_if(event = 1 AND time_days <= day) AS events"),
        F.sum("s_t").alias("survivors"),
    )
    with_rollup = daily_totals.withColumn(
        "risk_level", F.expr("explode(array(risk_level, 'all'))")
    )
    return with_rollup.groupBy(*groups, "risk_level", "day").agg(
        F.expr("sum(stays) AS stay_count"),
        F.expr("sum(events) AS events_by_day"),
        F.expr("1 - sum(events) / sum(stays) AS observed_survival"),
        F.expr("sum(survivors) / sum(stays) AS predicted_survival"),
    )


def compute_risk_histogram(
    scores: DataFrame, groups: Sequence[str], bins: int = 30
) -> DataFrame:
    """Count rows in ``bins`` equal-width bins over each group's risk range, including empty bins.

    Risks are rounded to six decimals and binned as integers, so a risk on an edge always goes to the upper bin.
    Null risks, which indicate a missing model, are excluded.
    """
    groups = list(groups)
    risk_counts = checkpoint(
        scores.filter("risk IS NOT NULL")
        .groupBy(*groups, F.expr(f"{_RISK_MILLIONTHS_SQL} AS level"))
        .count()
    )
    ranges = risk_counts.groupBy(*groups).agg(
        F.min("level").alias("low"), F.expr("max(level) - min(level) AS span")
    )
    bin_sql = (
        f"int(least({bins}L * (level - low) DIV greatest(span, 1) + 1, {bins})) AS bin"
    )
    binned = risk_counts.join(ranges, groups).selectExpr(
        *groups, "low", "span", bin_sql, "count"
    )
    empty_bins = ranges.selectExpr(
        "*", f"explode(sequence(1, {bins})) AS bin", "0L AS count"
    )
    counts = (
        binned.unionByName(empty_bins)
        .groupBy(*groups, "low", "span", "bin")
        .agg(F.sum("count").alias("row_count"))
    )
    return counts.selectExpr(
        *groups,
        "bin",
        f"(low + double(span) * (bin - 1) / {bins}) / 1000000 AS lower_edge",
        f"(low + double(span) * bin / {bins}) / 1000000 AS upper_edge",
        "row_count",
    )


def compute_brier_over_time(points: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the Brier score at each grid point, for stays that are censored at the horizon only.

    ``points`` has one row per stay and grid point: ``t``, its ``days``, the predicted ``s_t``, and the stay's
    ``time_days`` and ``event``.
    """
    error = F.expr("s_t - IF(event = 1 AND time_days <= days, 0, 1)")
    return _with_integrated_brier(
        points.groupBy(*groups, "t", "days").agg(avg(error * error).alias("brier")),
        groups,
    )


def compute_weighted_brier_over_time(
    points: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Like :func:`compute_brier_over_time`, but for whole-day times with censoring on any day (Graf et al., 1999).

    Stays with a known outcome at a grid point get inverse probability of censoring weights (IPCW).
    Stays are aggregated by day before weighting, and all times past the grid point are capped at the next day.
    """
    keys = [*groups, "t", "days"]
    loss_sql = "CASE WHEN time_days > days THEN (1 - s_t) * (1 - s_t) WHEN event = 1 THEN s_t * s_t ELSE 0 END"
    daily_totals = points.groupBy(
        *keys, F.expr("least(time_days, days + 1) AS day")
    ).agg(
        count("*").alias("stays"),
        F.expr("count_if(event = 0) AS censored"),
        F.expr(f"sum({loss_sql}) AS loss"),
    )
    window = Window.partitionBy(*keys).orderBy("day")
    at_risk = F.sum("stays").over(
        window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    p_uncensored = product(F.expr("1 - censored / at_risk")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    weighted = daily_totals.withColumn("at_risk", at_risk).withColumn(
        "uncensored", p_uncensored
    )
    scores = weighted.groupBy(*keys).agg(
        F.expr("sum(loss / nvl(uncensored, 1)) / sum(stays) AS brier")
    )
    return _with_integrated_brier(scores, groups)


def _with_integrated_brier(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add the integrated Brier score up to each grid point, using the trapezoidal rule and a score of 0 on day 0."""
    window = Window.partitionBy(*groups).orderBy("days")
    width = col("days") - lag("days", 1, 0).over(window)
    height = (col("brier") + lag("brier", 1, 0.0).over(window)) / 2
    integrated_brier = try_divide(F.sum("area").over(window), col("days"))
    return (
        scores.withColumn("area", width * height)
        .withColumn("integrated_brier", integrated_brier)
        .drop("area")
    )
