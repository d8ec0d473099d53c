"""Parametric survival models of post-discharge readmission and mortality."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from aftercare.models.boosted import (
    BoostedWeibull,
    TreePreprocessor,
    fit_boosted_weibull,
)
from aftercare.models.features import Imputer
from aftercare.models.weibull import fit_weibull
from aftercare.operators import metrics, scoring
from aftercare.operators.concordance import concordance
from aftercare.plans.features.jobs import filter_train_split
from aftercare.plans.job import Job
from aftercare.plans.tables import TableResolver
from aftercare.session import checkpoint, run_in_parallel, create_local_df
from aftercare.sources.lake import Source
from aftercare.tasks import MORTALITY, READMISSION, TASKS, Task

# Features provided in a scoring request.
REQUEST_FEATURES = "age length_of_stay_days sbp_mean spo2_mean hr_mean creatinine_mean wbc_mean".split()

_PREDICTIONS_SCHEMA = f"hadm_id bigint, split string, time_days double, event int, risk double, {scoring.CURVES_SCHEMA}"
_EVALUATION_SCHEMA = (
    "task string, split string, row_count bigint, positives bigint, c_index double, auc double, "
    "average_precision double, brier double, integrated_brier double"
)


def readmission_survival_model(spark: SparkSession, source: Source) -> DataFrame:
    """Train and save the boosted Weibull model of 30-day readmission, and predict a survival curve per discharge."""
    return _train_and_predict(spark, source, READMISSION)


def mortality_survival_model(spark: SparkSession, source: Source) -> DataFrame:
    """Train and save the boosted Weibull model of 12-month mortality, and predict a survival curve per discharge."""
    return _train_and_predict(spark, source, MORTALITY)


def survival_model_evaluation(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the saved survival models on each split: C-index, metrics at the horizon and integrated Brier score."""
    tables = TableResolver(spark, source)
    empty_df = create_local_df(spark, [], _EVALUATION_SCHEMA)
    models = load_or_train_models(tables)
    group_columns = ["task", "split"]
    if not models:
        return empty_df
    scores = _score_stays(tables, models)
    brier_scores = metrics.compute_brier_over_time(
        scoring.compute_survival_points(scores, [model.curve for model in models]),
        group_columns,
    )
    integrated_brier = brier_scores.groupBy(*group_columns).agg(
        max_by("integrated_brier", "t").alias("integrated_brier")
    )
    # Each metric starts with a series of short Spark jobs, so run them concurrently to avoid idle cores.
    metric_funcs = [concordance, metrics.ranking_metrics]
    concordance_df, ranking_df = run_in_parallel(
        spark, lambda func: func(scores, group_columns), metric_funcs
    )
    return (
        ranking_df.join(concordance_df.select(*group_columns, "c_index"), group_columns)
        .join(integrated_brier, group_columns)
        .select(empty_df.columns)
    )


def weibull_survival_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit and save a plain Weibull regression for each outcome, using the scoring request features."""
    with Job("weibull_survival_fit", spark, source) as job:
        train = filter_train_split(job.gold)
        imputer = Imputer.fit(train, REQUEST_FEATURES)

        def fit_and_save(task: Task) -> list[tuple[str, str, float]]:
            model = fit_weibull(train, imputer, task.time_column, task.event_column)
            job.save_model(f"{task.name}_weibull", model)
            if model is None:
                return []
            estimates = {name: ratio for name, _, _, ratio in model.log_scale.ratios()}
            estimates |= {
                "scale": math.exp(model.log_scale.intercept),
                "shape": model.shape,
            }
            return [(task.name, *item) for item in estimates.items()]

        rows = [
            row
            for task_rows in run_in_parallel(spark, fit_and_save, TASKS)
            for row in task_rows
        ]
        return create_local_df(
            spark, rows, "task string, parameter string, estimate double"
        )


def load_or_train_models(tables: TableResolver) -> list[BoostedWeibull]:
    """Load the survival models from storage, first training and saving any that are missing."""

    def load(task: Task) -> BoostedWeibull | None:
        return tables.load_model(_get_model_name(task), BoostedWeibull)

    untrained_tasks = [task for task in TASKS if load(task) is None]
    if untrained_tasks:
        _train_models(tables, untrained_tasks)
    return [model for model in map(load, TASKS) if model is not None]


def _get_model_name(task: Task) -> str:
    return f"{task.name}_survival"


def _train_models(
    tables: TableResolver, tasks: Sequence[Task]
) -> list[BoostedWeibull | None]:
    """Train and save the models for ``tasks`` in parallel, sharing one fitted preprocessor."""
    preprocessor = TreePreprocessor.fit(filter_train_split(tables.gold))
    settings = tables.settings

    def fit_and_save(task: Task) -> BoostedWeibull | None:
        model = fit_boosted_weibull(
            tables.gold,
            preprocessor,
            task,
            settings.boosting,
            settings.seed,
            fits=len(tasks),
        )
        tables.save_model(_get_model_name(task), model)
        return model

    return run_in_parallel(tables.spark, fit_and_save, tasks)


def _score_stays(tables: TableResolver, models: Sequence[BoostedWeibull]) -> DataFrame:
    scored = scoring.with_risks(tables.gold, models)
    tasks = [model.curve.task for model in models]
    return checkpoint(
        scoring.unpivot_tasks(
            scored, tasks, ["hadm_id", "split"], scoring.outcome_and_risk_of
        )
    )


def _train_and_predict(spark: SparkSession, source: Source, task: Task) -> DataFrame:
    with Job(f"{task.name}_survival_model", spark, source) as job:
        (model,), empty_df = _train_models(job, [task]), create_local_df(
            spark, [], _PREDICTIONS_SCHEMA
        )
        if model is None:
            return empty_df
        scores = _score_stays(job, [model])
        c_index_by_split = dict(
            concordance(scores, ["split"]).select("split", "c_index").collect()
        )
        job.report(
            features=model.inputs.features,
            trees=len(model.ensemble.trees),
            concordance=c_index_by_split,
        )
        return scoring.with_response(
            scores, [model.curve], job.settings.risk_cuts
        ).select(empty_df.columns)
