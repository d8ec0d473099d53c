"""Cox models of in-hospital mortality and both post-discharge outcomes, fitted on the full train split.

Reports on the in-hospital model load the saved model, or fit it first if none is available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, when

from aftercare.models.cox import CoxModel, fit_cox
from aftercare.models.features import Imputer
from aftercare.operators import labels
from aftercare.operators.concordance import concordance
from aftercare.operators.frames import (
    find_missing_columns,
    union_all,
    drop_empty_columns,
)
from aftercare.operators.gold import LENGTH_OF_STAY
from aftercare.operators.metrics import compute_weighted_brier_over_time
from aftercare.plans.features.jobs import fit_imputer, filter_train_split
from aftercare.plans.gold.dataset import gold_with_notes
from aftercare.plans.job import Job
from aftercare.session import run_in_parallel, create_local_df
from aftercare.sources.lake import Source
from aftercare.tasks import TASKS, Task

INHOSPITAL_MODEL = "inhospital_cox"
BRIER_DAYS = range(1, 31)

_HAZARD_RATIOS_SCHEMA = "feature string, mean double, sd double, hazard_ratio double"
_CURVES_SCHEMA = "hadm_id bigint, split string, partial_hazard double, survival_function array<struct<t: int, s_t: double>>"
_BRIER_SCHEMA = "split string, t int, brier double, integrated_brier double"


def inhospital_cox_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit and save the in-hospital mortality Cox model, and return hazard ratios per standard deviation."""
    with Job("inhospital_cox_fit", spark, source) as job:
        model = _fit_on_gold(job)
        return create_local_df(
            spark, model.predictor.ratios() if model else [], _HAZARD_RATIOS_SCHEMA
        )


def inhospital_cox_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each stay's partial hazard and survival curve with the in-hospital Cox model."""
    with Job("inhospital_cox_curves", spark, source) as job:
        model = _load_or_fit_model(job)
        if model is None:
            return create_local_df(spark, [], _CURVES_SCHEMA)
        hazards = job.gold.select(
            "hadm_id", "split", model.partial_hazard(job.gold).alias("partial_hazard")
        )
        return hazards.withColumn(
            "survival_function", model.survival_function("partial_hazard")
        )


def inhospital_cox_evaluation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the in-hospital Cox model's concordance index for each split.

    The run record lists the columns that are populated in only one of the val and test splits.
    """
    with Job("inhospital_cox_evaluation", spark, source) as job:
        held_out = {
            split: drop_empty_columns(job.gold.filter(col("split") == split))
            for split in ("val", "test")
        }
        job.report(missing_against_each_other=find_missing_columns(**held_out))
        return _compute_concordance_by_split(
            _load_or_fit_model(job), [job.gold_in_context]
        )


def inhospital_cox_with_notes(spark: SparkSession, source: Source) -> DataFrame:
    """Fit the in-hospital Cox model with note embeddings, and evaluate it on val and test without them."""
    with Job("inhospital_cox_with_notes", spark, source) as job:
        train = filter_train_split(
            job.with_context(gold_with_notes(job, lambda: job.gold_in_context))
        )
        held_out = job.gold_in_context.filter("split <> 'train'")
        imputer = fit_imputer(job, train, without=[LENGTH_OF_STAY])
        imputed_columns = imputer.absent_from(held_out)
        job.report(filled_columns=imputed_columns)
        scores = _compute_concordance_by_split(
            _fit(job, "inhospital_cox_with_notes", train, imputer), [train, held_out]
        )
        imputed_count = (
            when(col("split") == "train", 0)
            .otherwise(len(imputed_columns))
            .alias("filled_columns")
        )
        return scores.select(
            "split", "row_count", "event_count", "pair_count", imputed_count, "c_index"
        )


def inhospital_cox_brier(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the in-hospital Cox model's censoring-weighted Brier score for each of the first 30 days."""
    with Job("inhospital_cox_brier", spark, source) as job:
        model = _load_or_fit_model(job)
        if model is None:
            return create_local_df(spark, [], _BRIER_SCHEMA)
        points = _hazards(model, job.gold_in_context).select(
            "*", inline(model.survival_function("risk", BRIER_DAYS))
        )
        return compute_weighted_brier_over_time(
            points.withColumn("days", col("t")), ["split"]
        ).drop("days")


def postdischarge_cox_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit and save a Cox model for each post-discharge outcome, as an interpretable baseline."""
    with Job("postdischarge_cox_fit", spark, source) as job:
        train = filter_train_split(job.gold)
        imputer = fit_imputer(job, train)
        penalizer = job.settings.cox_penalizer

        def fit_and_save(task: Task) -> list[tuple]:
            model = fit_cox(
                train,
                imputer,
                task.time_column,
                task.event_column,
                task.horizon_days,
                penalizer,
            )
            job.save_model(f"{task.name}_cox", model)
            return (
                [(task.name, *row) for row in model.predictor.ratios()] if model else []
            )

        rows = [
            row
            for task_rows in run_in_parallel(spark, fit_and_save, TASKS)
            for row in task_rows
        ]
        return create_local_df(spark, rows, f"task string, {_HAZARD_RATIOS_SCHEMA}")


def _with_inhospital_labels(stays: DataFrame) -> DataFrame:
    """Add in-hospital survival labels to Gold rows and drop those whose outcome is unknown."""
    labelled = labels.with_inhospital_survival(
        stays.withColumn("duration_days", col(LENGTH_OF_STAY))
    )
    return labelled.dropna(subset=["event_observed"])


def _load_or_fit_model(job: Job) -> CoxModel | None:
    return job.load_model(INHOSPITAL_MODEL, CoxModel) or _fit_on_gold(job)


def _fit_on_gold(job: Job) -> CoxModel | None:
    imputer = fit_imputer(job, filter_train_split(job.gold), without=[LENGTH_OF_STAY])
    return _fit(job, INHOSPITAL_MODEL, filter_train_split(job.gold_in_context), imputer)


def _fit(
    job: Job, model_name: str, train: DataFrame, imputer: Imputer
) -> CoxModel | None:
    horizon = labels.INHOSPITAL_HORIZON_DAYS
    penalizer = job.settings.cox_penalizer
    model = fit_cox(
        _with_inhospital_labels(train),
        imputer,
        "time_days",
        "event_observed",
        horizon,
        penalizer,
    )
    job.save_model(model_name, model)
    return model


def _hazards(model: CoxModel | None, stays: DataFrame) -> DataFrame:
    risk = (model.partial_hazard(stays) if model else lit(1.0)).alias("risk")
    return _with_inhospital_labels(stays).select(
        "split", "time_days", col("event_observed").alias("event"), risk
    )


def _compute_concordance_by_split(
    model: CoxModel | None, dfs: list[DataFrame]
) -> DataFrame:
    """Compute the C-index per split. Without a model it is null, but rows, events and pairs are still counted."""
    scores = concordance(union_all(_hazards(model, df) for df in dfs), ["split"])
    c_index = when(lit(model is not None), col("c_index")).alias("c_index")
    return scores.select("split", "row_count", "event_count", "pair_count", c_index)
