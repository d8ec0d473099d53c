"""Logistic regression jobs: the readmission classifier, notes ablation and external validation."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from aftercare.models.features import Imputer, select_features, kind_of
from aftercare.models.logistic import LogisticModel, fit_logistic, probability_or_null
from aftercare.operators import gold, labels
from aftercare.operators.frames import union_all
from aftercare.operators.metrics import (
    compute_roc_pr_points,
    compute_risk_histogram,
    ranking_metrics,
)
from aftercare.plans.features.jobs import fit_imputer, filter_train_split
from aftercare.plans.gold.dataset import gold_with_notes
from aftercare.plans.job import Job
from aftercare.session import checkpoint, run_in_parallel, create_local_df
from aftercare.sources.lake import Source
from aftercare.tasks import MIN_ROWS, TASKS, Task

READMISSION_MODEL = "readmission_logistic"

# Features available in both the hospital and eICU datasets.
SHARED_FEATURES = ["gender", "age", *gold.VITAL_FEATURES]


def readmission_logistic_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit and save the class-balanced readmission classifier, and return odds ratios per standard deviation."""
    with Job("readmission_logistic_fit", spark, source) as job:
        model, rows = _fit_readmission_classifier(job), []
        if model is not None:
            rows = [
                *model.predictor.ratios(),
                ("intercept", None, None, math.exp(model.predictor.intercept)),
            ]
        return create_local_df(
            spark, rows, "feature string, mean double, sd double, odds_ratio double"
        )


def readmission_logistic_evaluation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the readmission classifier's ROC AUC, average precision and Brier score for each split."""
    with Job("readmission_logistic_evaluation", spark, source) as job:
        return ranking_metrics(_score_readmissions(job), ["split"])


def readmission_logistic_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Return all points on the readmission classifier's ROC and precision-recall curves for each split."""
    with Job("readmission_logistic_curves", spark, source) as job:
        return compute_roc_pr_points(_score_readmissions(job), ["split"]).drop(
            "threshold_millionths"
        )


def readmission_logistic_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a 30-bin histogram of predicted readmission probabilities, grouped by split and event label."""
    with Job("readmission_logistic_histogram", spark, source) as job:
        return compute_risk_histogram(_score_readmissions(job), ["split", "event"])


def notes_ablation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each outcome's classifier with and without note embeddings on the val and test splits."""
    with Job("notes_ablation", spark, source) as job:
        stays = gold_with_notes(job, lambda: job.gold_for_one_pass)
        train = filter_train_split(stays)
        held_out = stays.filter("split IN ('val', 'test')")
        full_imputer = fit_imputer(job, train)
        structured_imputer = full_imputer.restricted_to(
            name for name in full_imputer.features if kind_of(name) != "embedding"
        )
        imputers = {"structured": structured_imputer, "with_notes": full_imputer}

        def fit_and_score(task_and_variant: tuple[Task, str]) -> DataFrame:
            task, variant = task_and_variant
            model = fit_logistic(train, imputers[variant], task.event_column)
            group_columns = [
                lit(task.name).alias("task"),
                lit(variant).alias("variant"),
                col("split"),
            ]
            return _score_rows(model, held_out, task.event_column, *group_columns)

        all_scores = union_all(
            run_in_parallel(spark, fit_and_score, product(TASKS, imputers))
        )
        return ranking_metrics(all_scores, ["task", "variant", "split"]).drop(
            "average_precision"
        )


def external_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Fit an in-hospital mortality model on the train split and evaluate it on each eICU hospital."""
    with Job("external_validation", spark, source) as job:
        label_column = "event_flag_mortality"
        stays = job.stays.join(job.vitals.drop("admityear"), "hadm_id", "left")
        stays = checkpoint(stays.select("split", label_column, *SHARED_FEATURES))
        labelled = stays.filter(col(label_column).isin(0, 1))
        model = fit_logistic(
            filter_train_split(labelled),
            Imputer.fit(filter_train_split(stays), SHARED_FEATURES),
            label_column,
        )
        job.save_model("inhospital_logistic", model)

        external_stays = gold.build_external_split(
            job.unit_stays, job.settings.cohort.min_age
        ).dropna(subset=[label_column])
        external_cohorts = expr(
            "explode(array(split, concat('hospital_', hospitalid))) AS cohort"
        )
        scores = [
            _score_rows(
                model,
                labelled.filter("split = 'test'"),
                label_column,
                col("split").alias("cohort"),
            ),
            _score_rows(model, external_stays, label_column, external_cohorts),
        ]
        return ranking_metrics(union_all(scores), ["cohort"]).drop("average_precision")


def yearly_model_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest yearly retraining: for each year, fit on stays whose follow-up ended earlier and test on its discharges."""
    with Job("yearly_model_backtest", spark, source) as job:
        stays = job.gold
        features = select_features(job.gold, gold.LABEL_COLUMNS)
        discharge_year = F.year("index_time").alias("discharge_year")

        def fit_and_score(task_and_year: tuple[Task, int]) -> DataFrame:
            task, year = task_and_year
            train = stays.filter(
                f"year(index_time + INTERVAL {task.horizon_days} DAYS) < {year}"
            )
            row_count, event_count = train.agg(
                count("*"), count_if(col(task.event_column) == 1)
            ).first()
            can_train = row_count >= MIN_ROWS and 0 < event_count < row_count
            model = (
                fit_logistic(train, Imputer.fit(train, features), task.event_column)
                if can_train
                else None
            )
            metadata_exprs = (
                f"'{task.name}' AS task",
                f"{row_count}L AS train_rows",
                f"{event_count}L AS train_events",
            )
            test = stays.filter(discharge_year == year)
            return _score_rows(
                model,
                test,
                task.event_column,
                discharge_year,
                *map(expr, metadata_exprs),
            )

        # If there are no stays, use a placeholder year so that the empty result still has its schema.
        years = [
            year for (year,) in stays.select(discharge_year).distinct().collect()
        ] or [0]
        all_scores = union_all(
            run_in_parallel(spark, fit_and_score, product(TASKS, years))
        )
        group_columns = ["task", "discharge_year", "train_rows", "train_events"]
        return ranking_metrics(all_scores, group_columns).drop("average_precision")


def _with_readmit_label(job: Job) -> DataFrame:
    return labels.with_short_stay_readmission(
        job.gold.withColumn("duration_days", col(gold.LENGTH_OF_STAY))
    )


def _fit_readmission_classifier(job: Job) -> LogisticModel | None:
    train = filter_train_split(_with_readmit_label(job))
    model = fit_logistic(
        train, fit_imputer(job, train, without=[gold.LENGTH_OF_STAY]), "readmit_30d"
    )
    job.save_model(READMISSION_MODEL, model)
    return model


def _score_readmissions(job: Job) -> DataFrame:
    """Score every stay with the saved readmission classifier, fitting it first if none is available."""
    model = job.load_model(
        READMISSION_MODEL, LogisticModel
    ) or _fit_readmission_classifier(job)
    return _score_rows(model, _with_readmit_label(job), "readmit_30d", col("split"))


def _score_rows(
    model: LogisticModel | None,
    df: DataFrame,
    label_column: str,
    *group_columns: Column,
) -> DataFrame:
    return df.select(
        *group_columns,
        col(label_column).alias("event"),
        probability_or_null(model, df).alias("risk"),
    )
